"""Every job that has a SQL statement of its result agrees with DuckDB on that SQL.

The SQL lives beside the jobs (``cohortkit/plans/sql``) and is written independently of the
Spark plans: correlated lookups and whole-table windows instead of chunked fills, hot-key
splits and aggregates. Both run on the smallest scale and on the data set with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from cohortkit import jobs
from cohortkit.plans.oracles import oracle_queries
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

ORACLES = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, name)(spark, root)
    cols, expected = rows_of_duck(duck(root), ORACLES[name])
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), expected)
