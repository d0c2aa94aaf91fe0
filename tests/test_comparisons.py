"""The log-rank test and the type check against values worked out on small made-up rows."""

from __future__ import annotations

import pytest

from cohortkit.operators.survival import chi_squared_tail, competing_incidence, log_rank
from cohortkit.plans import tables as T
from cohortkit.plans.cohort import Cohort
from cohortkit.sources.sheet import dictionary_from_rows


def test_chi_squared_tail_at_its_five_percent_points():
    for df, x in ((1, 3.841459), (2, 5.991465), (3, 7.814728), (10, 18.307038)):
        assert chi_squared_tail(x, df) == pytest.approx(0.05, abs=1e-7)


def test_log_rank_of_two_groups(spark):
    rows = [("a", 1.0, 1), ("a", 2.0, 1), ("a", 2.0, 0), ("a", 4.0, 1), ("b", 2.0, 1), ("b", 3.0, 0), ("b", 5.0, 1), ("b", 6.0, 1), ("b", None, 1)]
    got = {r["site"]: r for r in log_rank(spark.createDataFrame(rows, "site string, time double, event int"), "site").collect()}
    timed = [r for r in rows if r[1] is not None]
    expected = variance = 0.0
    for t in {t for _, t, e in timed if e}:
        n, n_a = sum(u >= t for _, u, _ in timed), sum(u >= t and g == "a" for g, u, _ in timed)
        d = sum(u == t and e for _, u, e in timed)
        expected += d * n_a / n
        variance += d * (n - d) / (n - 1) * n_a / n * (1 - n_a / n) if n > 1 else 0
    assert got["a"]["expected"] == pytest.approx(expected) and got["b"]["expected"] == pytest.approx(6 - expected)
    assert (got["a"]["n_subjects"], got["a"]["observed"], got["b"]["n_subjects"], got["b"]["observed"]) == (4, 3, 4, 3)
    assert got["a"]["chisq"] == pytest.approx((3 - expected) ** 2 / variance) and got["a"]["df"] == 1
    assert got["b"]["p_value"] == pytest.approx(chi_squared_tail(got["b"]["chisq"], 1))


@pytest.mark.parametrize("rows, df", [([], None), ([(None, 1.0, 1)], 0), ([("a", 1.0, 1), ("b", 1.0, 1)], 1), ([("a", 1.0, 0), ("b", 2.0, 0)], 0)])
def test_log_rank_without_a_comparison(spark, rows, df):
    got = log_rank(spark.createDataFrame(rows, "site string, time double, event int"), "site").collect()
    assert len(got) == len(rows)
    assert all(r["df"] == df and r["chisq"] is None and r["p_value"] is None for r in got)


def test_competing_shares_add_up(spark):
    rows = [(1.0, "x"), (2.0, "y"), (2.0, "x"), (3.0, None), (4.0, "y")]
    got = competing_incidence(spark.createDataFrame(rows, "time double, cause string"), ["x", "y"]).orderBy("time").collect()
    assert [r["exit_free"] for r in got] == pytest.approx([0.8, 0.4, 0.4, 0.0])
    assert [r["cum_x"] for r in got] == pytest.approx([0.2, 0.4, 0.4, 0.4])
    assert [r["cum_y"] for r in got] == pytest.approx([0.0, 0.2, 0.2, 0.6])


def test_type_check_finds_the_first_misfit(spark):
    dictionary = dictionary_from_rows([(1, "id", "integer"), (2, "psa", "double"), (3, "seen", "Date"), (4, "note", "character"), (5, "void", "integer")])
    rows = [
        (3, "s", "f", "7", "1.", "2021-02-29", "x", None),
        (1, "s", "f", " 12 ", "4", "2020-02-29", "NA", "NA"),
        (2, "s", "f", "-3", " 1e3 ", "2020-2-1", "", " "),
        (4, "s", "f", "2.5", "-0.5", None, "7", ""),
    ]
    raw = spark.createDataFrame(rows, "row_no long, site string, export_file string, id string, psa string, seen string, note string, void string")
    got = {r["name"]: tuple(r)[1:] for r in T.sheet_type_check(Cohort(spark, raw, dictionary)).collect()}
    assert got == {
        "id": ("integer", 0, 4, 1, 4, "2.5", "double"),
        "psa": ("double", 0, 4, 2, 2, "1e3", "character"),
        "seen": ("Date", 1, 3, 2, 2, "2020-2-1", "character"),
        "note": ("character", 2, 2, 0, None, None, "character"),
        "void": ("integer", 4, 0, 0, None, None, None),
    }
    empty = T.sheet_type_check(Cohort(spark, raw.limit(0), dictionary)).collect()
    assert len(empty) == 5 and all(r["n_missing"] == r["n_values"] == 0 and r["found_type"] is None for r in empty)
