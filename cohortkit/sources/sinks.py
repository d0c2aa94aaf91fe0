"""Snapshots and file exports.

Every writer produces a folder of part files (one per task), so writes run in parallel;
nothing is gathered into one file on one machine.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> str:
    """Write a lossless columnar snapshot (nested columns included) and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def load_snapshot(spark: SparkSession, path: str, where: Mapping[str, str] | None = None) -> DataFrame:
    """Read a snapshot back; ``where`` selects partition values (read only those folders)."""
    df = spark.read.parquet(path)
    for col, value in (where or {}).items():
        df = df.where(F.col(col) == F.lit(value))
    return df


def stored_by_key(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """``df`` written to ``path`` in ``buckets`` by ``key`` and read back.

    Groups, windows and joins by ``key`` need no shuffle on the returned frame, nor do joins of two
    frames with equally many buckets."""
    spark, name = df.sparkSession, f"by_key_{uuid.uuid4().hex}"
    df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(name)
    stored = spark.table(name)
    # The name only served to read the buckets back; the files stay.
    spark.sql(f"DROP TABLE {name}")
    return stored


def write_csv(df: DataFrame, path: str, null: str = "NA", mode: str = "overwrite") -> str:
    """Write a flat table as CSV part files with a header; nulls print as ``null``."""
    df.write.mode(mode).option("header", True).option("nullValue", null).option(
        "emptyValue", '""'
    ).option("dateFormat", "yyyy-MM-dd").csv(path)
    return path


def unnest_child(nested: DataFrame, key: str, child: str, seq: str = "seq") -> DataFrame:
    """One row per element of ``child`` with its 1-based position; an empty list gives one
    row of nulls so that every key appears."""
    return nested.select(key, F.posexplode_outer(child).alias("_pos", "_item")).select(
        key,
        F.when(F.col("_item").isNotNull(), F.col("_pos") + 1).cast("int").alias(seq),
        "_item.*",
    )


def write_split(
    nested: DataFrame,
    key: str,
    children: Sequence[str],
    path: str,
    null: str = "NA",
) -> dict[str, str]:
    """Write one subject file plus one file per child list; every key appears in each."""
    out = {"subjects": write_csv(nested.drop(*children), f"{path}/subjects", null)}
    for child in children:
        out[child] = write_csv(unnest_child(nested, key, child), f"{path}/{child}", null)
    return out


def to_json_docs(nested: DataFrame, key: str, doc: str = "doc") -> DataFrame:
    """One JSON object per row; null fields are left out, dates print as ``yyyy-MM-dd``."""
    return nested.select(
        key,
        F.to_json(F.struct(*[F.col(c) for c in nested.columns]), {"dateFormat": "yyyy-MM-dd"}).alias(doc),
    )


def write_nested_json(nested: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a folder of JSON Lines files, one object per row, nulls omitted.

    The files are compressed with gzip, since field names repeated in every object are most of their text."""
    nested.write.mode(mode).option("dateFormat", "yyyy-MM-dd").option("ignoreNullFields", True).option("compression", "gzip").json(path)
    return path
