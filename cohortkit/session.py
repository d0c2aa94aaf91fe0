"""Where jobs write their snapshots, exports and lineage cuts.

Everything goes to a folder that every executor can reach, taken from the first of these
session settings that is present: ``cohortkit.output.dir``, ``spark.checkpoint.dir`` (the
cluster's shared checkpoint location) and ``spark.sql.warehouse.dir``, which Spark always sets.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "cohortkit.output.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for outputs of this session."""
    for key in (OUTPUT_DIR_KEY, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    return (checkpoint or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/cohortkit/{name}/{uuid.uuid4().hex}"


@contextmanager
def working_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder for a job's intermediate tables, removed when the job is done with it."""
    path = new_output_dir(spark, f"{name}/work")
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, its lineage cut.

    The copy survives lost executors, and Spark's context cleaner can remove it once nothing
    refers to it (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{shared_root(df.sparkSession)}/cohortkit/checkpoints")
    return df.checkpoint()
