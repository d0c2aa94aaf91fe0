"""Clean, long and per-subject tables of a cohort, and the ingest's data-quality reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import years_between
from cohortkit.functions.dates import parse_iso_date
from cohortkit.operators.events import enrich, first_event_all_ties, first_line, nth_value, transition_kind
from cohortkit.operators.nested import empty_if_null, nest
from cohortkit.operators.ordered import fill_down, with_row_number
from cohortkit.operators.stats import profile_numeric
from cohortkit.operators.suggest import suggest_entries
from cohortkit.plans import study as S
from cohortkit.plans.cohort import Cohort, _all_null, _any_not_null, kin_key
from cohortkit.session import checkpointed
from cohortkit.sources.sheet import cast_cell, sheet_tokens

SHEET_COLUMNS = [
    "row_no", "site", "export_file", "id", "age_dx", "fam_hx", "eth", "last_fu", "last_fu_origin", "fu_years",
    "biopsy_date", "biopsy_origin", "biopsy_psa", "closest_date", "closest_psa", "biopsy_vol", "grade",
    "pos_cores", "trt_date", "trt_mod",
]


def clean_sheet(c: Cohort) -> DataFrame:
    return c.clean.select(*SHEET_COLUMNS)


def negative_value_audit(c: Cohort) -> DataFrame:
    return c.negative_rows.select(*SHEET_COLUMNS)


def orphan_rows(c: Cohort) -> DataFrame:
    return c.orphans


def repeated_subject_ids(c: Cohort) -> DataFrame:
    """Ids heading two or more blocks, with where and how often they appear."""
    return (
        c.typed.where(F.col(S.KEY).isNotNull())
        .groupBy(S.KEY)
        .agg(
            F.count(F.lit(1)).alias("n_blocks"),
            F.min(S.ORDER).alias("first_row_no"),
            F.max(S.ORDER).alias("last_row_no"),
            F.count_distinct("site").alias("n_sites"),
        )
        .where(F.col("n_blocks") >= 2)
    )


def _stray_fields():
    return F.concat_ws(",", *[F.when(F.col(f).isNotNull(), F.lit(f)) for f in S.SUBJECT_FIELDS])


def _is_stray():
    return F.col(S.KEY).isNull() & F.col("owner").isNotNull() & _any_not_null(S.SUBJECT_FIELDS)


def stray_header_values(c: Cohort) -> DataFrame:
    """Continuation rows that carry subject fields, with the names of those fields."""
    return c.owned.where(_is_stray()).select(S.ORDER, F.col("owner").alias(S.KEY), _stray_fields().alias("fields"))


def numeric_profile(c: Cohort) -> DataFrame:
    """Profile of each numeric sheet column (negatives kept) and of the relatedness degree."""
    lookup = c.kin.select("relation", F.col("degree").cast("int").alias("degree"))
    with_degree = enrich(c.typed, lookup, kin_key("fam_hx"), "relation", ["degree"])
    return profile_numeric(with_degree, [*S.MASKED_NUMBERS, "degree"])


def subject_table(c: Cohort) -> DataFrame:
    return c.subjects


def family_events(c: Cohort) -> DataFrame:
    return c.family


def biopsy_events(c: Cohort) -> DataFrame:
    return c.biopsies.select(S.KEY, S.ORDER, "seq", *S.BIOPSY_FIELDS)


def reading_events(c: Cohort) -> DataFrame:
    return c.readings.select(S.KEY, S.ORDER, "seq", *S.READING_FIELDS)


def treatment_events(c: Cohort) -> DataFrame:
    return c.treatments.select(S.KEY, S.ORDER, "seq", *S.TREATMENT_FIELDS)


def cohort_labels(c: Cohort) -> DataFrame:
    return c.labels


def trimmed_biopsies(c: Cohort) -> DataFrame:
    return c.trimmed.select(S.KEY, S.ORDER, "seq", "cohort", *S.BIOPSY_FIELDS)


def relatives_with_degree(c: Cohort) -> DataFrame:
    return c.relatives


def cohort_sizes(c: Cohort) -> DataFrame:
    """Subjects per cohort label, plus an ``all`` row."""
    per = c.labels.groupBy("cohort").agg(F.count_distinct(S.KEY).alias("n_subjects"))
    total = c.labels.agg(F.count_distinct(S.KEY).alias("n_subjects")).select(F.lit("all").alias("cohort"), "n_subjects")
    return per.unionByName(total)


def subject_features(c: Cohort) -> DataFrame:
    """One row of per-subject features from the untrimmed history."""
    placeholder = _all_null(S.BIOPSY_FIELDS)
    bio = c.biopsies.groupBy(S.KEY).agg(
        F.count(F.when(~placeholder, F.lit(1))).cast("int").alias("n_biopsies"),
        F.max("grade").cast("int").alias("max_grade"),
    )
    trt = c.treatments.groupBy(S.KEY).agg(F.min("trt_date").alias("first_trt_date"))
    return (
        c.labels.select(S.KEY, "cohort")
        .join(bio, S.KEY, "left")
        .join(c.first_biopsy, S.KEY, "left")
        .join(c.family_flags, S.KEY, "left")
        .join(trt, S.KEY, "left")
        .select(
            S.KEY,
            "cohort",
            F.coalesce("n_biopsies", F.lit(0)).cast("int").alias("n_biopsies"),
            "first_date",
            "first_psa",
            "first_cores",
            "first_density",
            "density_band",
            "max_grade",
            F.coalesce("has_first_degree", F.lit(False)).alias("has_first_degree"),
            F.coalesce("has_family_history", F.lit(False)).alias("has_family_history"),
            "first_trt_date",
        )
    )


def biopsy_gaps(c: Cohort) -> DataFrame:
    """Calendar years from each trimmed biopsy's previous trimmed biopsy."""
    first_kept = F.col("seq") == F.col("n_trimmed") + 1
    prev = F.when(~first_kept, F.col("prev_biopsy_date"))
    return c.trimmed.select(
        S.KEY,
        S.ORDER,
        "cohort",
        "biopsy_date",
        prev.alias("prev_date"),
        years_between(prev, F.col("biopsy_date")).alias("gap_years"),
    )


def grade_transitions(c: Cohort) -> DataFrame:
    """Grade change of each dated biopsy from the previous dated biopsy of the subject.

    Undated biopsies sort last, so the previous dated biopsy is the previous in event order.
    """
    dated = c.biopsies.where(F.col("biopsy_date").isNotNull())
    prev_grade = F.col("prev_grade").cast("int")
    return dated.select(
        S.KEY,
        S.ORDER,
        "biopsy_date",
        prev_grade.alias("prev_grade"),
        F.col("grade").cast("int").alias("grade"),
        transition_kind(F.col("grade"), prev_grade).alias("kind"),
        years_between(F.col("prev_biopsy_date"), F.col("biopsy_date"), basis="fixed").alias("years_since_prev"),
    )


def first_line_treatment(c: Cohort) -> DataFrame:
    """First-line modality, counting hormone therapy bridged to radiotherapy or surgery as the latter."""
    per = c.treatments.groupBy(S.KEY).agg(
        nth_value("seq", 1, "trt_mod").alias("first_mod"),
        nth_value("seq", 2, "trt_mod").alias("second_mod"),
        F.bool_or(_any_not_null(S.TREATMENT_FIELDS)).alias("_treated"),
    )
    return (
        c.subjects.select(S.KEY)
        .join(per, S.KEY, "left")
        .withColumn("_treated", F.coalesce("_treated", F.lit(False)))
        .select(
            S.KEY,
            "first_mod",
            "second_mod",
            first_line("first_mod", "second_mod", "_treated", S.FIRST_LINE_BRIDGES, S.NO_TREATMENT).alias("first_line"),
        )
    )


def last_biopsy_before_treatment(c: Cohort) -> DataFrame:
    """Latest biopsy strictly before the first treatment, and the calendar years between."""
    first = c.treatments.where(F.col("trt_date").isNotNull()).groupBy(S.KEY).agg(F.min("trt_date").alias("first_trt_date"))
    bio = c.biopsies.where(F.col("biopsy_date").isNotNull()).select(S.KEY, "biopsy_date")
    joined = first.join(bio, S.KEY, "left")
    before = F.when(F.col("biopsy_date") < F.col("first_trt_date"), F.col("biopsy_date"))
    return (
        joined.groupBy(S.KEY, "first_trt_date")
        .agg(F.max(before).alias("last_biopsy_date"))
        .withColumn("wait_years", years_between("last_biopsy_date", "first_trt_date"))
    )


def first_biopsy_all_ties(c: Cohort) -> DataFrame:
    cols = [S.KEY, S.ORDER, "biopsy_date", "biopsy_psa", "biopsy_vol", "grade", "pos_cores"]
    return first_event_all_ties(c.biopsies.select(*cols), S.KEY, "biopsy_date")


def biopsy_readings_paired(c: Cohort) -> DataFrame:
    """Biopsy list that keeps each reading with the biopsy on the same sheet row."""
    fields = ["biopsy_date", "biopsy_origin", "biopsy_psa", "closest_date", "closest_psa", "biopsy_vol", "grade", "pos_cores"]
    return c.block_rows.where(_any_not_null(fields)).select(F.col("owner").alias(S.KEY), S.ORDER, *fields)


def subject_event_counts(c: Cohort) -> DataFrame:
    """Real (non-placeholder) relatives, biopsies, readings and treatments per subject."""
    def counts(df: DataFrame, fields, out: str) -> DataFrame:
        return df.groupBy(S.KEY).agg(F.count(F.when(_any_not_null(fields), F.lit(1))).alias(out))

    out = c.subjects.select(S.KEY)
    for df, fields, name in (
        (c.family, S.FAMILY_FIELDS, "n_family"),
        (c.biopsies, S.BIOPSY_FIELDS, "n_biopsies"),
        (c.readings, S.READING_FIELDS, "n_readings"),
        (c.treatments, S.TREATMENT_FIELDS, "n_treatments"),
    ):
        out = out.join(counts(df, fields, name), S.KEY, "left")
    return out.select(S.KEY, *[F.coalesce(n, F.lit(0)).cast("int").alias(n) for n in ("n_family", "n_biopsies", "n_readings", "n_treatments")])


def site_quality_summary(c: Cohort) -> DataFrame:
    """Per site: rows, files, subjects and the problems the ingest sets aside or flags.

    Flags are computed from the raw cells in one projection, ownership by one fill-down of a
    narrow table, and all counts by one aggregate."""
    types = {col.name: col.type for col in c.dictionary}
    tokens = sheet_tokens(c.raw, list(types))
    typed = {n: cast_cell(F.col(n), types[n], n == S.KEY, S.FOLLOW_UP_UNIT.get(n)) for n in set(S.AUDITED_NUMBERS) | set(S.SUBJECT_FIELDS)}
    masked = {n: F.when(typed[n] >= 0, typed[n]) if n in S.MASKED_NUMBERS else typed[n] for n in S.SUBJECT_FIELDS}
    negative = reduce(lambda a, b: a | b, [F.coalesce(typed[n] < 0, F.lit(False)) for n in S.AUDITED_NUMBERS])
    blank = reduce(lambda a, b: a & b, [F.col(n).isNull() for n in types])
    subject_field = reduce(lambda a, b: a | b, [masked[n].isNotNull() for n in S.SUBJECT_FIELDS])
    flags = tokens.select(
        S.ORDER, "site", "export_file", typed[S.KEY].alias(S.KEY),
        negative.alias("_negative"), blank.alias("_blank"), subject_field.alias("_subject_field"),
    )
    owned = fill_down(flags, S.KEY, S.ORDER, within=["export_file"], out="owner", chunk_rows=c.chunk_rows, tasks=c.tasks)
    stray = F.col(S.KEY).isNull() & F.col("owner").isNotNull() & F.col("_subject_field")

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    return owned.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("export_file").alias("n_files"),
        F.count(S.KEY).alias("n_header_rows"),
        F.count_distinct(S.KEY).alias("n_ids"),
        count_if(F.col("owner").isNull()).alias("n_orphan_rows"),
        count_if(F.col("_negative")).alias("n_negative_rows"),
        count_if(F.col("_blank")).alias("n_blank_rows"),
        count_if(stray).alias("n_stray_rows"),
    )


def sheet_type_check(c: Cohort) -> DataFrame:
    """Per sheet column: missing cells, values, and the values that do not fit the declared type.

    ``found_type`` is the narrowest type that every value fits. The first misfit's text is looked
    up by its row, so the counting pass aggregates numbers only."""
    names = [col.name for col in c.dictionary]
    declared = c.spark.createDataFrame([(col.name, col.type) for col in c.dictionary], "name string, type string")
    cells = sheet_tokens(c.raw, names).select(
        S.ORDER, F.inline(F.array(*[F.struct(F.lit(col.name).alias("name"), F.lit(col.type.lower()).alias("_type"), F.col(col.name).alias("_cell")) for col in c.dictionary]))
    )
    cell = F.col("_cell")
    fits = {
        "integer": cell.rlike(r"^-?[0-9]+\z"),
        "double": cell.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"),
        "date": cell.rlike(r"^[0-9-]+\z") & parse_iso_date(cell).isNotNull(),
    }
    tested = cells.select(S.ORDER, "name", "_type", cell.isNotNull().alias("_value"), *[F.coalesce(fit, F.lit(False)).alias(t) for t, fit in fits.items()])
    misfit = F.col("_value") & ~reduce(lambda rest, t: F.when(F.col("_type") == t, F.col(t)).otherwise(rest), fits, F.lit(True))
    stats = tested.groupBy("name").agg(
        F.count_if(~F.col("_value")).alias("n_missing"),
        F.count_if("_value").alias("n_values"),
        F.count_if(misfit).alias("n_misfits"),
        F.min(F.when(misfit, F.col(S.ORDER))).alias("first_misfit_row"),
        *[F.count_if(t).alias(f"_{t}") for t in fits],
    )
    found = F.when(F.col("n_values") > 0, F.coalesce(
        *[F.when(F.col(f"_{t}") == F.col("n_values"), F.lit("Date" if t == "date" else t)) for t in fits], F.lit("character")
    ))
    # One row per dictionary column, used twice below and small enough to send to every task.
    per_column = checkpointed(stats.withColumn("found_type", found))
    first = per_column.where("first_misfit_row IS NOT NULL").select(F.col("name").alias("_name"), F.col("first_misfit_row").alias("_row"))
    at_row = c.raw.join(F.broadcast(first), F.col(S.ORDER) == F.col("_row"))
    texts = sheet_tokens(at_row, names, keep=["_name"]).groupBy("_name").agg(
        F.min(F.coalesce(*[F.when(F.col("_name") == n, F.col(n)) for n in names])).alias("first_misfit")
    )
    counts = [F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_missing", "n_values", "n_misfits")]
    return (
        declared.join(per_column, "name", "left").join(texts, F.col("name") == F.col("_name"), "left")
        .select("name", "type", *counts, "first_misfit_row", "first_misfit", "found_type")
    )


def archived_flat_table(c: Cohort) -> DataFrame:
    """Flat sheet as the archived workflow kept it: filled ids, a dense record number,
    underscores for spaces in text, the relatedness degree, and zero or negative numbers
    blanked."""
    text = {t: F.replace(F.col(t), F.lit(" "), F.lit("_")) for t in c.text_columns}
    positive = {n: F.when(F.col(n) > 0, F.col(n)) for n in S.MASKED_NUMBERS}
    staged = c.owned.withColumns({**text, **positive}).withColumn("fam_hx", F.replace(F.col("fam_hx"), F.lit("_"), F.lit("")))
    filled = with_row_number(staged, S.ORDER, out="rec", chunk_rows=c.chunk_rows, tasks=c.tasks)
    lookup = c.kin.select("relation", F.col("degree").cast("int").alias("degree"))
    with_degree = enrich(filled, lookup, F.col("fam_hx"), "relation", ["degree"])
    return with_degree.select(
        S.ORDER, "rec", F.col("owner").alias(S.KEY), "age_dx", "fam_hx", "degree", "eth", "last_fu", "last_fu_origin",
        "fu_years", "biopsy_date", "biopsy_origin", "biopsy_psa", "closest_date", "closest_psa", "biopsy_vol", "grade",
        "pos_cores", "trt_date", "trt_mod",
    )


def nested_cohort(c: Cohort) -> DataFrame:
    """One row per subject: demographics, the four event lists in event order, cohort label."""
    family = nest(c.family, S.KEY, "family", S.FAMILY_FIELDS, S.ORDER)
    biopsies = nest(c.biopsies, S.KEY, "biopsies", S.BIOPSY_FIELDS, "seq")
    readings = nest(c.readings, S.KEY, "readings", S.READING_FIELDS, "seq")
    treatments = nest(c.treatments, S.KEY, "treatments", S.TREATMENT_FIELDS, "seq")
    out = (
        c.subjects.join(family, S.KEY, "left")
        .join(biopsies, S.KEY, "left")
        .join(readings, S.KEY, "left")
        .join(treatments, S.KEY, "left")
        .join(c.labels.select(S.KEY, "cohort"), S.KEY, "left")
    )
    types = {f.name: f.dataType for f in out.schema.fields}
    arrays = ["family", "biopsies", "readings", "treatments"]
    return out.select(
        S.KEY, "site", *S.SUBJECT_FIELDS,
        *[empty_if_null(a, types[a].elementType) for a in arrays],
        "cohort",
    )


def spelling_suggestions(c: Cohort) -> DataFrame:
    """Relatives and treatments that no dictionary entry matches, with the entries they may stand for."""

    def suggested(field: str, values: DataFrame, entries: DataFrame) -> DataFrame:
        counted = values.where("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("n_rows"))
        found = suggest_entries(counted, entries)
        return found.select(F.lit(field).alias("field"), "value", "suggestion", "distance", "n_rows")

    relatives = c.family.select(kin_key("fam_hx").alias("value"))
    modalities = c.spark.createDataFrame([(m,) for m in S.MODALITIES], "entry string")
    return suggested("fam_hx", relatives, c.kin.select(F.col("relation").alias("entry"))).unionByName(
        suggested("trt_mod", c.treatments.select(F.col("trt_mod").alias("value")), modalities)
    )
