"""From ragged sheet exports to clean long tables, subjects and cohort labels.

The sheet holds one block of rows per subject: the block's first row carries the subject id
and demographics, and relatives, biopsies, marker readings and treatments sit side by side
in the block's rows. ``Cohort`` turns that into:

* ``typed`` and ``clean``: every sheet row typed by the column dictionary, then cleaned;
* ``owned``: each row with the id that owns it (filled down within its file);
* ``family``, ``biopsies``, ``readings``, ``treatments``: one long table per event kind;
* ``subjects`` and ``labels``: one row per subject.

Every table is a lazily built DataFrame; the same object is reused by all jobs built from
one ``Cohort``, so Spark shares the common work within a query. Long tables are the working
form; nesting happens only for snapshots and exports.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import band, normalize_text, ratio, recode
from cohortkit.operators.clean import any_below, mask_invalid
from cohortkit.operators.events import enrich
from cohortkit.operators.ordered import DEFAULT_CHUNK_ROWS, DEFAULT_HOT_ROWS, fill_down, filled_in_runs, hot_keys, sequence_events
from cohortkit.plans import study as S
from cohortkit.sources.sheet import SheetColumn, load_dictionary, type_cell, type_sheet
from cohortkit.sources.sinks import stored_by_key

#: Sheet rows in one bucket of a persisted cohort, and in one task that sorts them.
BUCKET_ROWS = 1 << 19


def _any_not_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])


def _all_null(cols) -> Column:
    return ~_any_not_null(cols)


def _row_set(rows: DataFrame) -> tuple:
    """The number of rows and a checksum of their positions, whatever their order."""
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(S.ORDER).cast("decimal(38,0)"))).first())


def kin_key(c: Column | str) -> Column:
    """Relatedness lookup key: lower case with spaces and underscores removed."""
    return normalize_text(F.col(c) if isinstance(c, str) else c, remove=(" ", "_"))


class Cohort:
    """Derived tables of one sheet, built lazily and shared between jobs."""

    def __init__(
        self,
        spark: SparkSession,
        raw: DataFrame,
        dictionary: list[SheetColumn],
        kin: DataFrame | None = None,
        chunk_rows: int = DEFAULT_CHUNK_ROWS,
        hot_rows: int = DEFAULT_HOT_ROWS,
    ):
        self.spark = spark
        self.raw = raw
        self.dictionary = dictionary
        self._kin = kin
        self.chunk_rows = chunk_rows
        self.hot_rows = hot_rows
        #: Buckets by owner that a persisted cohort is stored in.
        self.buckets: int | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, **options) -> "Cohort":
        """Cohort of the tables ``sheet_rows``, ``sheet_columns`` and ``kin_degrees`` stored as
        Parquet in folder ``root``."""
        root = root.rstrip("/")
        raw = spark.read.parquet(f"{root}/sheet_rows.parquet")
        dictionary = load_dictionary(spark, f"{root}/sheet_columns.parquet")
        kin = spark.read.parquet(f"{root}/kin_degrees.parquet")
        return cls(spark, raw, dictionary, kin, **options)

    @classmethod
    def from_owned(
        cls, spark: SparkSession, owned: DataFrame, dictionary: list[SheetColumn], kin: DataFrame | None = None, **options
    ) -> "Cohort":
        """Cohort built from already owned clean rows (the ``owned`` table of another cohort,
        for example read back from storage)."""
        out = cls(spark, owned.drop("owner"), dictionary, kin, **options)
        out._take_owned(owned)
        return out

    def _take_owned(self, owned: DataFrame) -> None:
        self.__dict__["owned"] = owned
        self.__dict__["clean"] = owned.drop("owner")
        # A header row owns itself: taken from ``owner``, its id keeps the way the rows are stored by it.
        self.__dict__["header_rows"] = owned.where(F.col(S.KEY).isNotNull()).withColumn(S.KEY, F.col("owner")).drop("owner")

    def persist(self, path: str, tables: Sequence[str] = ()) -> "Cohort":
        """A cohort whose owned clean rows are written below ``path``, in buckets by owner, and read back.

        Whatever is grouped, ordered or joined by subject is then worked out bucket by bucket,
        without another shuffle. ``tables`` names further tables to write in the same buckets, for
        jobs that read them many times. Lineage starts at the written tables, so a lost executor
        is recovered by re-reading files rather than by replaying the whole derivation. ``path`` should
        be a folder that every executor can reach, such as one below the checkpoint folder.
        """
        rows = _row_set(self.raw)
        buckets = self.__dict__["tasks"] = self._tasks_for(rows[0])
        out = Cohort(self.spark, self.raw, self.dictionary, self._kin, self.chunk_rows, self.hot_rows)
        out.buckets = buckets
        given = "owned" in self.__dict__
        owned = stored_by_key(self.owned if given else self._owned_as_read(), f"{path}/owned", "owner", buckets)
        if not given and _row_set(owned) != rows:
            # The sheet came in another order when it was read again, so rows are missing or there twice.
            owned = stored_by_key(self.owned, f"{path}/filled", "owner", buckets)
        out._take_owned(owned)
        for name in tables:
            out.__dict__[name] = stored_by_key(getattr(out, name), f"{path}/{name}", S.KEY, buckets)
        return out

    # ---- sheet rows -------------------------------------------------------------------

    def _tasks_for(self, rows: int) -> int:
        return max(self.spark.sparkContext.defaultParallelism, -(-rows // BUCKET_ROWS))

    @cached_property
    def tasks(self) -> int:
        """Tasks among which sheet rows are dealt when they are sorted, so that each gets a bounded number."""
        return self._tasks_for(self.raw.count())

    @cached_property
    def text_columns(self) -> list[str]:
        return [c.name for c in self.dictionary if c.type.lower() == "character" and c.name not in S.FOLLOW_UP_UNIT]

    @cached_property
    def typed(self) -> DataFrame:
        """Sheet rows typed by the dictionary: trimmed, null tokens removed, unit stripped;
        negatives kept and text in its original case."""
        return self._typed(self.raw)

    def _typed(self, raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        return type_sheet(raw, self.dictionary, wide_integers=(S.KEY,), units=S.FOLLOW_UP_UNIT, keep=keep)

    @cached_property
    def negative_rows(self) -> DataFrame:
        """Typed rows holding a negative number, for review; they stay in the data."""
        return self.typed.where(any_below(S.AUDITED_NUMBERS, 0))

    def _cleaned(self, typed: DataFrame) -> DataFrame:
        masked = mask_invalid(typed, S.MASKED_NUMBERS, lower=0)
        return masked.withColumns({c: F.lower(F.col(c)) for c in self.text_columns})

    @cached_property
    def clean(self) -> DataFrame:
        """Typed rows with negative numbers blanked and text lower-cased. Nothing is dropped."""
        return self._cleaned(self.typed)

    @cached_property
    def owned(self) -> DataFrame:
        """Clean rows with ``owner``: the id of the nearest row at or before it in its file.

        Cells are typed before the fill-down, since typed rows take less than half the room of
        the text cells, with their many ways to write a missing value, in its shuffle."""
        return fill_down(
            self.clean, S.KEY, S.ORDER, within=["export_file"], out="owner", chunk_rows=self.chunk_rows, tasks=self.tasks
        )

    def _owned_as_read(self) -> DataFrame:
        """``owned`` without a shuffle of rows that are stored right below their header.

        Only the others, such as those that another task reads than their header, are brought together
        with the headers. The sheet is read once for each kind, so rows must come in the same order each time."""
        header = type_cell(F.col(S.KEY), "integer", wide_integer=True)
        marked = self.raw.withColumn("owner", filled_in_runs(header, S.ORDER, "export_file"))
        below = self._cleaned(self._typed(marked.where("owner IS NOT NULL"), keep=["owner"]))
        apart = self._cleaned(self._typed(marked.where("owner IS NULL"))).withColumn("_apart", F.lit(True))
        headers = self.raw.select(S.ORDER, "export_file", header.alias(S.KEY)).where(F.col(S.KEY).isNotNull())
        both = apart.unionByName(headers, allowMissingColumns=True)
        filled = fill_down(
            both, S.KEY, S.ORDER, within=["export_file"], out="owner", chunk_rows=self.chunk_rows, tasks=self.tasks
        )
        return below.unionByName(filled.where("_apart").drop("_apart"))

    @cached_property
    def orphans(self) -> DataFrame:
        """Rows before the first id of their file: they belong to no subject."""
        return self.owned.where(F.col("owner").isNull()).select("row_no", "site", "export_file")

    @cached_property
    def block_rows(self) -> DataFrame:
        return self.owned.where(F.col("owner").isNotNull())

    @cached_property
    def header_rows(self) -> DataFrame:
        return self.clean.where(F.col(S.KEY).isNotNull())

    # ---- subjects ---------------------------------------------------------------------

    @cached_property
    def subjects(self) -> DataFrame:
        """One row per id from its first header row (smallest row_no), ethnic groups recoded."""
        fields = ["site", *S.SUBJECT_FIELDS]
        first = F.min_by(F.struct(*[F.col(c) for c in fields]), F.col(S.ORDER))
        return (
            self.header_rows.groupBy(S.KEY)
            .agg(first.alias("_h"))
            .select(S.KEY, *[F.col(f"_h.{c}").alias(c) for c in fields])
            .withColumn("eth", recode("eth", S.ETHNICITY_RULES, mode="first"))
        )

    @cached_property
    def subject_count(self) -> DataFrame:
        return self.subjects.agg(F.count(F.lit(1)).alias("n"))

    @cached_property
    def hot_limit(self) -> int | None:
        """``hot_rows`` if any subject has more rows than that, else None.

        One pass over ids and positions answers it for all event tables, which then need no
        path for hot subjects."""
        return None if hot_keys(self.block_rows, "owner", self.hot_rows).isEmpty() else self.hot_rows

    # ---- long event tables ------------------------------------------------------------

    def events(self, fields) -> DataFrame:
        """Block rows holding any of ``fields``, plus a placeholder for each header row that
        holds none of them, keyed by the owning id."""
        keep = _any_not_null(fields) | F.col(S.KEY).isNotNull()
        return self.block_rows.where(keep).select(F.col("owner").alias(S.KEY), S.ORDER, *fields)

    @cached_property
    def family(self) -> DataFrame:
        return self.events(S.FAMILY_FIELDS)

    @cached_property
    def biopsies(self) -> DataFrame:
        """Biopsy rows with ``seq``, previous date and grade, and the unrecoded origin."""
        rows = self.events(S.BIOPSY_FIELDS).withColumn("origin_raw", F.col("biopsy_origin")).withColumn(
            "biopsy_origin", recode("biopsy_origin", S.ORIGIN_RULES, mode="first")
        )
        return sequence_events(
            rows, S.KEY, "biopsy_date", previous=("biopsy_date", "grade"), hot_rows=self.hot_limit, chunk_rows=self.chunk_rows
        )

    @cached_property
    def readings(self) -> DataFrame:
        return sequence_events(
            self.events(S.READING_FIELDS), S.KEY, "closest_date", hot_rows=self.hot_limit, chunk_rows=self.chunk_rows
        )

    @cached_property
    def treatment_rows(self) -> DataFrame:
        """Treatment cells as cleaned: not recoded, not de-duplicated, no placeholders."""
        return self.block_rows.where(_any_not_null(S.TREATMENT_FIELDS)).select(
            F.col("owner").alias(S.KEY), S.ORDER, *S.TREATMENT_FIELDS
        )

    @cached_property
    def treatments(self) -> DataFrame:
        """Treatments with hormone labels merged and exact repeats (same date and modality,
        nulls equal) reduced to the earliest row; numbered by date."""
        recoded = self.events(S.TREATMENT_FIELDS).withColumn("trt_mod", recode("trt_mod", S.TREATMENT_RULES, mode="all"))
        kept = recoded.groupBy(S.KEY, *S.TREATMENT_FIELDS).agg(F.min(S.ORDER).alias(S.ORDER))
        return sequence_events(kept, S.KEY, "trt_date", hot_rows=self.hot_limit, chunk_rows=self.chunk_rows)

    # ---- per-subject tables -----------------------------------------------------------

    @cached_property
    def labels(self) -> DataFrame:
        """Cohort label by the first known grade, with the count of leading ungraded rows."""
        graded = F.col("grade").isNotNull()
        agg = self.biopsies.groupBy(S.KEY).agg(
            F.min_by("grade", F.when(graded, F.col("seq"))).alias("first_grade"),
            F.min(F.when(graded, F.col("seq"))).alias("_first_seq"),
            F.count(F.lit(1)).alias("_rows"),
        )
        return self.subjects.select(S.KEY).join(agg, S.KEY, "left").select(
            S.KEY,
            F.when(F.col("first_grade") == 1, F.lit(S.G1))
            .when(F.col("first_grade").isNotNull(), F.lit(S.GX))
            .otherwise(F.lit(S.UNGRADED))
            .alias("cohort"),
            F.col("first_grade").cast("int").alias("first_grade"),
            F.coalesce(F.col("_first_seq") - 1, F.col("_rows"), F.lit(0)).cast("int").alias("n_trimmed"),
        )

    def ids_in(self, cohort: str) -> DataFrame:
        return self.labels.where(F.col("cohort") == cohort).select(S.KEY)

    @cached_property
    def g1_count(self) -> DataFrame:
        return self.ids_in(S.G1).agg(F.count(F.lit(1)).alias("n"))

    @cached_property
    def trimmed(self) -> DataFrame:
        """Biopsies of graded subjects from the first graded row on (event order)."""
        lab = self.labels.where(F.col("cohort") != S.UNGRADED).select(S.KEY, "cohort", "n_trimmed")
        return self.biopsies.join(lab, S.KEY, "inner").where(F.col("seq") > F.col("n_trimmed"))

    @cached_property
    def g1_trimmed(self) -> DataFrame:
        return self.trimmed.where(F.col("cohort") == S.G1)

    @cached_property
    def first_biopsy(self) -> DataFrame:
        """Each subject's earliest dated biopsy (ties by smallest row_no) with its density."""
        dated = F.col("biopsy_date").isNotNull()
        first = F.min_by(
            F.struct("biopsy_date", "biopsy_psa", "biopsy_vol", "pos_cores"),
            F.when(dated, F.struct("biopsy_date", S.ORDER)),
        )
        return (
            self.biopsies.groupBy(S.KEY)
            .agg(first.alias("_f"))
            .select(
                S.KEY,
                F.col("_f.biopsy_date").alias("first_date"),
                F.col("_f.biopsy_psa").alias("first_psa"),
                F.col("_f.pos_cores").alias("first_cores"),
                ratio("_f.biopsy_psa", "_f.biopsy_vol").alias("first_density"),
            )
            .withColumn("density_band", band("first_density", S.DENSITY_CUTS, S.DENSITY_LABELS))
        )

    @cached_property
    def family_flags(self) -> DataFrame:
        return self.family.groupBy(S.KEY).agg(
            F.coalesce(F.bool_or(F.coalesce(F.col("fam_hx").isin(list(S.FIRST_DEGREE)), F.lit(False))), F.lit(False)).alias(
                "has_first_degree"
            ),
            F.coalesce(F.bool_or(F.col("fam_hx").isNotNull()), F.lit(False)).alias("has_family_history"),
        )

    @cached_property
    def kin(self) -> DataFrame:
        if self._kin is None:
            raise ValueError("this cohort has no relatedness lookup")
        return self._kin

    @cached_property
    def relatives(self) -> DataFrame:
        """Family rows with the degree of relatedness from the lookup (joined by a broadcast
        after its size is checked)."""
        lookup = self.kin.select("relation", F.col("degree").cast("int").alias("degree"))
        return enrich(self.family, lookup, kin_key("fam_hx"), "relation", ["degree"]).select(
            S.KEY, S.ORDER, "fam_hx", "degree"
        )
