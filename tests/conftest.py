"""Shared fixtures: one local Spark session, test-data folders and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))
# Python workers of the local session import the package from the repository.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [str(REPO), os.environ.get("PYTHONPATH", "")] if p)

TABLES = ("sheet_rows", "sheet_columns", "kin_degrees")


def data_dir(name: str) -> str:
    """Folder of one data set (sf0.001, sf0.01, sf0.1 or odd) below TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="cohortkit-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cohortkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(scratch)
    session.conf.set("cohortkit.output.dir", scratch)
    yield session


def duck(folder: str):
    """A DuckDB connection with the sheet tables of ``folder`` registered as views."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    a, e = sorted(actual, key=_key), sorted(expected, key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
