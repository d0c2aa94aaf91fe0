"""Batches of rows between Spark and Python tasks, sized for whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(df: DataFrame, size: str = "4m") -> DataFrame:
    """``df``, its session set to hand rows to Python in batches of about ``size`` bytes.

    Batches are bounded by rows only unless this is set, and ten thousand long texts at once
    would take hundreds of megabytes in each task. A size that the session already has stays.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES, None) is None:
        conf.set(BATCH_BYTES, size)
    return df
