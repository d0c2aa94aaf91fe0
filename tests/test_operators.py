"""Operators checked against brute-force Python on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.functions import band, is_in, number_text, ratio, recode, years_between
from cohortkit.functions.text import clean_token
from cohortkit.operators import clean
from cohortkit.operators.ordered import fill_down, filled_in_runs, sequence_events, with_row_number
from cohortkit.operators.stats import exact_quantiles, frequency, median_limits
from cohortkit.operators.survival import kaplan_meier, median_time, risk_table
from cohortkit.session import new_output_dir
from cohortkit.sources.sinks import stored_by_key


def test_fill_down_matches_sequential_fill_across_chunks(spark):
    rng = random.Random(7)
    rows, n = [], 0
    for f in ("a", "b", "c"):
        # File c never has a value; the others start with rows before their first value.
        for _ in range(rng.randint(5, 40)):
            v = rng.choice([None, None, None, rng.randint(1, 9)]) if f != "c" else None
            rows.append((n, f, v))
            n += rng.randint(1, 3)
    df = spark.createDataFrame(rows, "pos long, f string, v int")
    for chunk in (1, 2, 5, 1 << 20):
        got = {r["pos"]: r["w"] for r in fill_down(df, "v", "pos", ["f"], out="w", chunk_rows=chunk).collect()}
        last = {}
        for pos, f, v in rows:
            if v is not None:
                last[f] = v
            assert got[pos] == last.get(f), (chunk, pos)


def test_rows_stored_in_order_are_filled_as_they_are_read(spark):
    rng = random.Random(4)
    rows, true, below, last, n = [], {}, {}, {}, 0
    for f in ("a", "b", None, "c"):
        for i in range(60):
            v = rng.randint(1, 9) if rng.random() < 0.2 else None
            step = rng.choice([1, 1, 1, 1, 1, 2])
            last[f] = v or last.get(f)
            below[n + step] = v or (below.get(n) if step == 1 and i else None)
            n += step
            true[n] = last[f]
            rows.append((n, f, v))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        stored = spark.createDataFrame(rows, "pos long, f string, v long").coalesce(1)
        for df in (stored, stored.repartition(3)):
            got = {r["pos"]: r["w"] for r in df.select("pos", filled_in_runs(F.col("v"), "pos", "f").alias("w")).collect()}
            assert len(got) == len(rows) and all(w in (None, true[pos]) for pos, w in got.items())
            if df is stored:
                assert {pos: w for pos, f, _ in rows if f and (w := got[pos])} == {pos: w for pos, f, _ in rows if f and (w := below[pos])}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_row_number_is_dense_for_any_chunk_size(spark):
    positions = sorted(random.Random(3).sample(range(10_000), 300))
    df = spark.createDataFrame([(p,) for p in positions], "pos long")
    for chunk in (7, 64, 1 << 20):
        got = sorted((r["pos"], r["rec"]) for r in with_row_number(df, "pos", chunk_rows=chunk).collect())
        assert [rec for _, rec in got] == list(range(1, len(positions) + 1))


def test_rows_to_fill_are_dealt_to_the_given_number_of_tasks(spark):
    df = spark.range(600).selectExpr("id AS pos", "id DIV 300 AS f", "IF(id % 50 = 3, id, NULL) AS v")
    filled = fill_down(df, "v", "pos", within=["f"], out="w", chunk_rows=10, tasks=7)
    assert filled.rdd.getNumPartitions() == 7
    assert {r["pos"]: r["w"] for r in filled.collect()} == {p: (p - 3) // 50 * 50 + 3 if p % 300 >= 3 else None for p in range(600)}


def test_rows_to_number_are_dealt_to_the_given_number_of_tasks(spark):
    numbered = with_row_number(spark.range(0, 1200, 2).toDF("pos"), "pos", chunk_rows=10, tasks=7)
    assert numbered.rdd.getNumPartitions() == 7
    assert sorted((r["pos"], r["rec"]) for r in numbered.collect()) == [(2 * i, i + 1) for i in range(600)]


def _brute_sequence(rows):
    out = {}
    by_key = {}
    for key, date, pos, grade in rows:
        by_key.setdefault(key, []).append((date, pos, grade))
    for key, items in by_key.items():
        items.sort(key=lambda x: (x[0] is None, x[0] or dt.date.min, x[1]))
        prev = (None, None)
        for i, (date, pos, grade) in enumerate(items, 1):
            out[pos] = (i, prev[0], prev[1])
            prev = (date, grade)
    return out


@pytest.mark.parametrize("hot_rows,chunk_rows", [(1 << 16, 1 << 20), (2, 3), (0, 1)])
def test_sequence_events_same_on_ordinary_and_hot_paths(spark, hot_rows, chunk_rows):
    rng = random.Random(11)
    rows = []
    for pos in range(400):
        key = rng.choice([1, 1, 1, 1, 2, 3, 4, 5])  # key 1 is hot
        date = rng.choice([None, dt.date(2010, 1, 1) + dt.timedelta(days=rng.randint(0, 30))])
        rows.append((key, date, pos, rng.choice([None, 1, 2, 3])))
    df = spark.createDataFrame(rows, "id long, d date, row_no long, grade int")
    got = sequence_events(df, "id", "d", previous=("d", "grade"), hot_rows=hot_rows, chunk_rows=chunk_rows)
    expected = _brute_sequence(rows)
    result = {r["row_no"]: (r["seq"], r["prev_d"], r["prev_grade"]) for r in got.collect()}
    assert result == expected


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = np.random.default_rng(5)
    values = [float(x) for x in rng.integers(0, 50, 501)] + [None] * 20
    groups = [int(g) for g in rng.integers(0, 4, len(values))]
    df = spark.createDataFrame(list(zip(groups, values)), "g int, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["g"]).collect()}
    for g in set(groups):
        vals = np.array([v for gg, v in zip(groups, values) if gg == g and v is not None])
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert got[g][name] == pytest.approx(float(np.percentile(vals, p * 100)))
    empty = exact_quantiles(df.where("v < 0"), "v").collect()
    assert len(empty) == 1 and empty[0]["median"] is None


def test_exact_quantiles_of_distinct_values_sort_only_the_ranges_they_need(spark):
    rng = np.random.default_rng(6)
    values = [*rng.normal(0, 3, 4000).tolist(), 0.0, 1e-310, -1e300]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    probs = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}
    result = exact_quantiles(df, "v", probs, count_as="n", extremes=True)
    got = result.collect()[0]
    for name, p in probs.items():
        assert got[name] == pytest.approx(float(np.percentile(values, p * 100))), name
    assert (got["n"], got["min"], got["max"]) == (len(values), min(values), max(values))
    assert "windowspecdefinition(_q_v" not in result._jdf.queryExecution().optimizedPlan().toString()


def test_median_limits_match_plain_resampling(spark):
    """Made-up subjects with none, one or many values; groups of a few and of many subjects."""
    rng = np.random.default_rng(8)
    sizes = {"one each": [1] * 150, "many": rng.integers(0, 9, 150).tolist(), "few have one": [1] * 40 + [0] * 110, "single": [1] + [0] * 149}
    values = {g: [rng.gamma(2, 300, n).round() + 50 * (i % 7) for i, n in enumerate(ns)] for g, ns in sizes.items()}
    rows = [(g, i, float(v)) for g, subjects in values.items() for i, vs in enumerate(subjects) for v in [*vs, np.nan]]
    df = spark.createDataFrame(rows, "g string, id long, v double").withColumn("v", F.nanvl("v", F.lit(None)))
    got = {r["g"]: r for r in median_limits(df, "id", "v", ["g"], F.lit(150)).collect()}
    for g, subjects in values.items():
        draws = (np.concatenate([subjects[i] for i in rng.integers(0, 150, 150)]) for _ in range(4000))
        medians = [np.median(d) for d in draws if len(d)]
        low, high = np.quantile(medians, [0.015, 0.035]), np.quantile(medians, [0.965, 0.985])
        assert low[0] <= got[g]["lower"] <= low[1] and high[0] <= got[g]["upper"] <= high[1], (g, got[g], low, high)


def test_calendar_years_match_anniversary_rule(spark):
    rng = random.Random(1)

    def add_years(d, k):
        try:
            return d.replace(year=d.year + k)
        except ValueError:  # 29 February in a common year falls back to 28 February
            return d.replace(year=d.year + k, day=28)

    def brute(a, b):
        k = b.year - a.year
        if add_years(a, k) > b:
            k -= 1
        start, end = add_years(a, k), add_years(a, k + 1)
        return k + (b - start).days / (end - start).days

    pairs = [(dt.date(2016, 2, 29), dt.date(2017, 2, 28)), (dt.date(2016, 2, 29), dt.date(2020, 3, 1)),
             (dt.date(2017, 1, 1), dt.date(2017, 4, 1)), (dt.date(2020, 5, 5), dt.date(2019, 1, 1))]
    for _ in range(300):
        a = dt.date(2004, 1, 1) + dt.timedelta(days=rng.randint(0, 7000))
        pairs.append((a, a + dt.timedelta(days=rng.randint(-800, 6000))))
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r["y"] for r in df.select(years_between("a", "b").alias("y")).collect()]
    for (a, b), y in zip(pairs, got):
        assert y == pytest.approx(brute(a, b), abs=1e-12), (a, b)


def test_recode_first_occurrence_and_all(spark):
    df = spark.createDataFrame([("latino",), ("latin latin",), ("caucasian",), (None,), ("a$b",)], "s string")
    first = [r[0] for r in df.select(recode("s", [("latin", "hispanic"), ("$", "\\")], mode="first")).collect()]
    assert first == ["hispanico", "hispanic latin", "caucasian", None, "a\\b"]
    every = [r[0] for r in df.select(recode("s", [("latin", "x")], mode="all")).collect()]
    assert every == ["xo", "x x", "caucasian", None, "a$b"]


def test_ratio_band_and_membership(spark):
    df = spark.createDataFrame([(3.0, 0.0), (0.0, 0.0), (1.5, 10.0), (None, 2.0), (-1.0, 0.0)], "n double, d double")
    rows = df.select(ratio("n", "d").alias("r")).select("r", band("r", [0.15], ["low", "high"]).alias("b")).collect()
    assert [r["r"] for r in rows] == [float("inf"), None, 0.15, None, float("-inf")]
    assert [r["b"] for r in rows] == ["high", None, "high", None, "low"]
    m = spark.createDataFrame([(1,), (2,), (None,)], "x int").select(is_in("x", [1, None]).alias("m"))
    assert [r["m"] for r in m.collect()] == [True, False, True]


def test_clean_token_trims_spaces_and_no_break_spaces(spark):
    # Padding with a no-break space is made up for the test, as spreadsheet exports write it.
    df = spark.createDataFrame([(" Caucasian ",), ("NA",), ("  ",), (" NA ",), ("x",), (None,)], "s string")
    assert [r[0] for r in df.select(clean_token("s")).collect()] == ["Caucasian", None, None, None, "x", None]


def _brute_km(times, events):
    out = []
    surv = 1.0
    for t in sorted(set(times)):
        n = sum(1 for x in times if x >= t)
        d = sum(1 for x, e in zip(times, events) if x == t and e == 1)
        surv *= 1 - d / n
        out.append((t, n, d, surv))
    return out


def test_kaplan_meier_matches_product_limit(spark):
    rng = random.Random(2)
    times = [float(rng.randint(0, 12)) / 2 for _ in range(80)]
    events = [rng.choice([0, 1]) for _ in times]
    df = spark.createDataFrame(list(zip(times, events)), "time double, event int")
    got = kaplan_meier(df).orderBy("time").collect()
    for row, (t, n, d, s) in zip(got, _brute_km(times, events)):
        assert (row["time"], row["n_risk"], row["n_event"]) == (t, n, d)
        assert row["survival"] == pytest.approx(s)
    surv = [r["survival"] for r in got]
    assert all(a >= b for a, b in zip(surv, surv[1:]))


def test_kaplan_meier_without_censoring_is_empirical_and_can_reach_zero(spark):
    times = [1.0, 2.0, 2.0, 3.0, 5.0]
    df = spark.createDataFrame([(t, 1) for t in times], "time double, event int")
    got = kaplan_meier(df).orderBy("time").collect()
    for row in got:
        assert row["survival"] == pytest.approx(sum(1 for x in times if x > row["time"]) / len(times))
    last = got[-1]
    assert last["survival"] == 0 and last["std_err"] is None and last["lower"] is None and last["upper"] is None


def test_risk_table_counts_at_whole_years(spark):
    data = [(0.5, 1), (1.0, 0), (2.7, 1), (3.0, 1), (-0.5, 1), (None, 0)]
    df = spark.createDataFrame(data, "time double, event int")
    got = {r["t"]: (r["n_risk"], r["n_event_before"]) for r in risk_table(df).collect()}
    timed = [(t, e) for t, e in data if t is not None]
    expect = {
        t: (sum(1 for x, _ in timed if x >= t), sum(1 for x, e in timed if e == 1 and x < t)) for t in range(0, 4)
    }
    assert got == expect


def test_frequency_shares_sum_to_100(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "x string")
    rows = frequency(df, "x").collect()
    assert sum(r["pct"] for r in rows) == pytest.approx(100.0)
    assert {r["x"]: r["n"] for r in rows} == {"a": 2, "b": 1, None: 1}


def test_inferred_csv_lookup(spark, tmp_path):
    from cohortkit.sources.sheet import read_inferred

    (tmp_path / "kin.csv").write_text("relation,degree\n father ,1\nuncle,NA\n")
    rows = read_inferred(spark, str(tmp_path / "kin.csv")).collect()
    assert [(r["relation"], r["degree"]) for r in rows] == [("father", 1), ("uncle", None)]


def test_median_survival_on_an_exact_tie_is_the_midpoint(spark):
    """20 subjects: survival falls to exactly 0.5 at time 5 and further at time 6."""
    times = [1] * 1 + [2] * 4 + [3] * 1 + [4] * 3 + [5] * 1 + [6] * 10
    df = spark.createDataFrame([(float(t), 1) for t in times], "time double, event int")
    assert median_time(kaplan_meier(df)).first()[0] == 5.5


def test_numbers_print_without_exponent(spark):
    values = [12345678.0, 0.0005, 6.0, 5.5, 0.0, -2.5e-7, 1e15, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(number_text("v")).collect()] == [
        "12345678", "0.0005", "6", "5.5", "0", "-0.00000025", "1000000000000000", None
    ]


def test_columns_are_chosen_renamed_and_moved(spark):
    df = spark.createDataFrame([(1, "x", 2.0, None), (None, None, None, "y")], "a int, b string, c double, b_note string")
    assert clean.select_columns(df, ["c"], ranges=[("a", "b")]).columns == ["a", "b", "c"]
    assert clean.select_columns(df, contains=["b"], exclude=["b"]).columns == ["b_note"]
    assert clean.rename_columns(df, ["p", "q", "r", "s"]).columns == ["p", "q", "r", "s"]
    assert clean.relocate(df, "c", before="b").columns == ["a", "c", "b", "b_note"]
    assert clean.relocate(df, "a", after="c").columns == ["b", "c", "a", "b_note"]
    assert [r.a for r in clean.sort_subjects(df, "a").collect()] == [1, None]
    assert [r.b for r in clean.across(df, ["b", "b_note"], F.upper).orderBy("c").collect()] == [None, "X"]
    assert clean.drop_empty_rows(df, ["a", "b"]).count() == 1
    assert clean.complete_cases(df, ["a", "b_note"]).count() == 0


def test_rows_stored_by_key_are_grouped_and_joined_without_a_shuffle(spark):
    made = spark.range(1000).selectExpr("id % 37 AS k", "id AS v")
    stored = stored_by_key(made, f"{new_output_dir(spark, 'stored-by-key')}/rows", "k", 4)
    assert sorted(stored.collect()) == sorted(made.collect())
    per_key = stored.groupBy("k").agg(F.sum("v").alias("total"))
    joined = stored.hint("merge").join(per_key, "k")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 1000
