"""Reading ragged sheet exports and typing their cells by a column dictionary.

A sheet is stored as text cells plus three bookkeeping columns: ``row_no`` (the row's
position in the export stream), ``site`` and ``export_file``. The column dictionary gives
each sheet column a declared type; typing never throws: text that does not parse is null.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.dates import parse_date
from cohortkit.functions.text import DEFAULT_NULL_TOKENS, clean_token, parse_quantity, trim_space

BOOKKEEPING = ("row_no", "site", "export_file")


@dataclass(frozen=True)
class SheetColumn:
    position: int
    name: str
    type: str


def load_dictionary(spark: SparkSession, path: str) -> list[SheetColumn]:
    """Read the column dictionary (a small fixed table) to the driver, ordered by position."""
    rows = spark.read.parquet(path).select("position", "name", "type").orderBy("position").collect()
    return [SheetColumn(int(r["position"]), r["name"], r["type"]) for r in rows]


def dictionary_from_rows(rows: Iterable[tuple[int, str, str]]) -> list[SheetColumn]:
    """Build a dictionary from (position, name, type) tuples."""
    return sorted((SheetColumn(int(p), n, t) for p, n, t in rows), key=lambda c: c.position)


def cast_cell(cell: Column, declared: str, wide_integer: bool = False, unit: str | None = None) -> Column:
    """Cast an already trimmed, token-cleaned text cell to its declared type."""
    if unit is not None:
        return parse_quantity(cell, unit, "double")
    kind = declared.lower()
    if kind == "integer":
        return cell.try_cast("bigint" if wide_integer else "int")
    if kind == "double":
        return cell.try_cast("double")
    if kind == "date":
        return parse_date(cell)
    if kind == "character":
        return cell
    raise ValueError(f"unknown declared type {declared!r}")


def type_cell(
    raw: Column,
    declared: str,
    wide_integer: bool = False,
    unit: str | None = None,
    null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS,
) -> Column:
    """Trim a text cell, null its missing-value tokens and cast it to its declared type."""
    return cast_cell(clean_token(raw, null_tokens), declared, wide_integer, unit)


def sheet_tokens(
    raw: DataFrame, names: Sequence[str], null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS, keep: Sequence[str] = ()
) -> DataFrame:
    """Raw cells trimmed and with missing-value tokens as null, still as text.

    Trimming and token removal are two projections: each trimmed value is computed once and
    then tested, which keeps the generated code of wide sheets small."""
    books = [c for c in BOOKKEEPING if c in raw.columns]
    tokens = list(null_tokens)
    trimmed = raw.select(*books, *[trim_space(F.col(n)).alias(n) for n in names], *keep)
    return trimmed.select(*books, *[F.when(~F.col(n).isin(tokens), F.col(n)).alias(n) for n in names], *keep)


def type_sheet(
    raw: DataFrame,
    dictionary: Sequence[SheetColumn],
    wide_integers: Iterable[str] = ("id",),
    units: Mapping[str, str] | None = None,
    null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Type every dictionary column of a raw text sheet.

    ``wide_integers`` are integer columns read as 64-bit; ``units`` maps a column to a unit
    suffix that is removed before the value is parsed as a double; ``keep`` names extra
    columns passed through unchanged.
    """
    units = dict(units or {})
    wide = set(wide_integers)
    tokens = sheet_tokens(raw, [c.name for c in dictionary], null_tokens, keep)
    cells = [cast_cell(F.col(c.name), c.type, c.name in wide, units.get(c.name)).alias(c.name) for c in dictionary]
    books = [F.col(c) for c in BOOKKEEPING if c in raw.columns]
    return tokens.select(*books, *cells, *[F.col(c) for c in keep])


def read_sheet_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Raw sheet rows stored as Parquet with the bookkeeping columns already present."""
    return spark.read.parquet(path)


def read_sheet_csv(
    spark: SparkSession,
    path: str,
    dictionary: Sequence[SheetColumn],
    header: bool = True,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Raw sheet rows from a folder of CSV exports laid out as ``site/name.csv``.

    Columns are bound by position to the dictionary names (a header line is skipped, not
    trusted). The row position is rebuilt from the scan: rows are numbered per file in
    split order, then offset by the row counts of the earlier splits of the same file, so
    ``row_no`` follows the file's line order without a single-task window. ``row_no`` values
    of different files are disjoint (files are laid end to end in path order). Quoted cells may
    hold line breaks, so a file is read by one task.
    """
    schema = T.StructType([T.StructField(c.name, T.StringType()) for c in dictionary])
    scan = (
        spark.read.schema(schema)
        .option("header", header)
        .option("encoding", encoding)
        .option("multiLine", True)
        .option("escape", '"')
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(path)
        .select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    split_rows = scan.groupBy("_file", "_split").agg(F.count(F.lit(1)).alias("_n"))
    # One row per file split: a small table, so a global window over it is cheap.
    offsets = split_rows.select(
        "_file",
        "_split",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_file", "_split").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_file", "_split").orderBy("_mono"))
    root = path.rstrip("/") + "/"
    relative = F.regexp_replace(F.col("_file"), r"^.*?" + _escape_regex(root.split("://")[-1]), "")
    numbered = scan.withColumn("_local", local).join(F.broadcast(offsets), ["_file", "_split"], "left")
    return numbered.select(
        (F.col("_offset") + F.col("_local") - 1).cast("bigint").alias("row_no"),
        F.substring_index(relative, "/", 1).alias("site"),
        relative.alias("export_file"),
        *[F.col(c.name) for c in dictionary],
    )


def _escape_regex(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)


def read_inferred(spark: SparkSession, path: str, null_token: str = "NA") -> DataFrame:
    """CSV with a header row and column types inferred from the data, for small lookup files
    whose layout is not fixed by a dictionary. Fields are trimmed; ``null_token`` is null."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("nullValue", null_token)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .csv(path)
    )
