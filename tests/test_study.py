"""Study tables on a small invented edge-case sheet, and laws of the nested snapshot,
exports and sketches on the stored test tables."""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortkit import jobs
from cohortkit.plans import analysis as A
from cohortkit.plans import reports as R
from cohortkit.plans import survival as V
from cohortkit.plans import tables as T
from cohortkit.plans.cohort import Cohort
from cohortkit.session import new_output_dir
from cohortkit.sources.manifest import file_manifest
from cohortkit.sources.sheet import dictionary_from_rows, read_sheet_csv
from cohortkit.sources.sinks import write_csv
from tests.conftest import data_dir

DICTIONARY = dictionary_from_rows(
    [
        (1, "id", "integer"), (2, "age_dx", "integer"), (3, "fam_hx", "character"), (4, "eth", "character"),
        (5, "last_fu", "Date"), (6, "last_fu_origin", "character"), (7, "fu_years", "character"),
        (8, "biopsy_date", "Date"), (9, "biopsy_origin", "character"), (10, "biopsy_psa", "double"),
        (11, "closest_date", "Date"), (12, "closest_psa", "double"), (13, "biopsy_vol", "double"),
        (14, "grade", "integer"), (15, "pos_cores", "integer"), (16, "trt_date", "Date"), (17, "trt_mod", "character"),
    ]
)

# Invented subjects for the test: seven blocks covering the dirty cases of real exports.
EDGE_SHEET = """id,age_dx,fam_hx,eth,last_fu,last_fu_origin,fu_years,biopsy_date,biopsy_origin,biopsy_psa,closest_date,closest_psa,biopsy_vol,grade,pos_cores,trt_date,trt_mod
3,70,Uncle,South East Asian,2020-06-01,Clinic,5.4 years,2015-01-10,TURP,3.0,,,,,,,
,,,,,,,2016-02-29,Biopsy_Diagnostic,4.5,2016-02-01,4.4,30,1,1,,
,,,,,,,2018-03-01,Biopsy_Diagnostic,5.0,,,35,1,0,,
1,60,Father,Caucasian,2020-01-01,Clinic,5 years,2015-01-01,Biopsy_Diagnostic,6.0,2014-12-15,5.8,40,1,2,2017-04-01,ADT
,,Brother,,,,,2017-01-01,Biopsy_Diagnostic,8.0,,,42,3,4,2017-04-01,LHRH
,,,,,,,2018-01-01,Biopsy_PostTreatment,1.0,,,30,2,1,2017-07-01,RT
2,65,,Latin,2019-07-01,Phone,3 years,2016-07-01,Biopsy_Diagnostic,-1,,,50,1,1,,
,,,,,,,,,,,,,,,,
4,55,Half Brother,,2020-03-01,Clinic,4 years,2016-03-01,Biopsy_Diagnostic,10,,,0,2,5,2016-06-01,RP
5,NA,Cousin,Native American,2021-01-01,Lab,7 years,2018-01-01,Biopsy_Diagnostic,7,,,35,2,3,2018-01-01,RP
,,,,,,,2014-01-01,Biopsy_Diagnostic,4.0,,,40,1,1,,
6,68,, Caucasian ,2019-05-01,Clinic,2 years,2017-05-01,TURP,2.5,,,60,1,,,
7,62,Son,Caucasian,2020-09-01,Clinic,6 years,2014-09-01,Biopsy_Diagnostic,5.5,,,25,1,2,,
,,,,,,,2015-09-01,Biopsy_Diagnostic,6.0,,,26,,0,2016-01-15,RT
"""

KIN = [("father", 1), ("brother", 1), ("son", 1), ("halfbrother", 2), ("uncle", 2), ("cousin", 3)]


@pytest.fixture(scope="module")
def edge(spark):
    folder = Path(tempfile.mkdtemp(prefix="edge-sheet-")) / "s001"
    folder.mkdir(parents=True)
    (folder / "export.csv").write_text(EDGE_SHEET)
    raw = read_sheet_csv(spark, str(folder.parent), DICTIONARY)
    kin = spark.createDataFrame(KIN, "relation string, degree int")
    return Cohort(spark, raw, DICTIONARY, kin)


def test_csv_reader_keeps_line_order(edge):
    rows = edge.raw.orderBy("row_no").select("row_no", "id", "export_file").collect()
    assert [r["row_no"] for r in rows] == list(range(14))
    assert rows[0]["id"] == "3" and rows[3]["id"] == "1"
    assert {r["export_file"] for r in rows} == {"s001/export.csv"}


def test_long_tables_and_labels(edge):
    assert edge.subjects.count() == 7
    assert edge.family.count() == 8
    assert edge.biopsies.count() == 13
    assert edge.readings.count() == 8
    assert edge.treatments.count() == 9
    labels = {r["id"]: r["cohort"] for r in edge.labels.collect()}
    assert {k for k, v in labels.items() if v == "g1"} == {1, 2, 3, 5, 6, 7}
    assert {k for k, v in labels.items() if v == "gx"} == {4}
    assert [r["row_no"] for r in T.negative_value_audit(edge).collect()] == [6]


def test_rows_missed_in_a_second_read_are_stored_all_the_same(spark, edge):
    cohort = Cohort(spark, edge.raw, DICTIONARY)
    # Stands for a sheet that came in another order when it was read again.
    cohort._owned_as_read = lambda: edge.owned.where("row_no <> 5")
    stored = cohort.persist(new_output_dir(spark, "missed_rows")).owned
    assert sorted(stored.select("row_no", "owner").collect()) == sorted(edge.owned.select("row_no", "owner").collect())


def test_baseline_tables(edge):
    age = A.baseline_age(edge).first()
    assert age["mean"] == pytest.approx(63.333333, abs=1e-6) and age["sd"] == pytest.approx(5.501515, abs=1e-6)
    eth = {r["eth"]: r["n"] for r in A.baseline_ethnicity(edge).collect()}
    assert eth == {"caucasian": 3, "asian": 1, "hispanic": 1, "first nations": 1, None: 1}
    fam = {r["has_first_degree"]: r["n"] for r in A.baseline_family_history(edge).collect()}
    assert fam == {True: 2, False: 5}
    grade = {r["first_grade"]: r["n"] for r in A.baseline_first_grade(edge).collect()}
    assert grade == {1: 6, 2: 1}


def test_followup_tables(edge):
    first = {r["first_line"]: r["n"] for r in A.first_treatment_table(edge).collect()}
    assert first == {"no_treat": 3, "rt": 2, "rp": 1}
    upgrade = {r["next_grade"]: r["n"] for r in A.upgrade_grade_table(edge).collect()}
    assert upgrade == {1: 4, 2: 2}
    top = {r["max_grade"]: r["n"] for r in A.max_grade_table(edge).collect()}
    assert top == {1: 4, 2: 1, 3: 1}


def test_survival_curve(edge):
    curve = V.upgrade_free_survival(V.time_to_event_table(edge)).orderBy("time").collect()
    assert [(r["time"], r["n_risk"], r["n_event"], r["n_censor"]) for r in curve][:3] == [
        (2.0, 6, 1, 1), (3.0, 4, 0, 1), (4.0, 3, 1, 0)
    ]
    assert curve[0]["survival"] == pytest.approx(5 / 6)
    assert curve[2]["survival"] == pytest.approx(5 / 9)
    assert curve[2]["std_err"] == pytest.approx(0.447214, abs=1e-6)
    assert curve[2]["cum_hazard"] == pytest.approx(0.5)


def _product_limit(rows):
    """Brute-force curve of (time, event) pairs: (time, n_risk, n_event, survival) per time."""
    out, surv = [], 1.0
    for t in sorted({t for t, _ in rows}):
        at_risk = sum(1 for u, _ in rows if u >= t)
        events = sum(1 for u, e in rows if u == t and e == 1)
        surv *= 1 - events / at_risk
        out.append((t, at_risk, events, pytest.approx(surv)))
    return out


def test_treatment_free_curve_matches_product_limit(edge):
    table = V.treatment_time_table(edge).collect()
    assert {r["event"] for r in table} <= {0, 1}
    pairs = [(r["time"], r["event"]) for r in table if r["time"] is not None]
    curve = V.treatment_free_survival(edge).orderBy("time").collect()
    assert [(r["time"], r["n_risk"], r["n_event"], r["survival"]) for r in curve] == _product_limit(pairs)
    assert all(a["survival"] >= b["survival"] for a, b in zip(curve, curve[1:]))


def test_progression_curves_are_per_cohort(edge):
    table = V.progression_time_table(edge).collect()
    labels = {r["id"]: r["cohort"] for r in edge.labels.collect()}
    assert {r["id"]: r["cohort"] for r in table} == {k: v for k, v in labels.items() if v != "ungraded"}
    curves = V.progression_free_by_cohort(edge).collect()
    for cohort in {r["cohort"] for r in table}:
        pairs = [(r["time"], r["event"]) for r in table if r["cohort"] == cohort and r["time"] is not None]
        got = sorted((r["time"], r["n_risk"], r["n_event"], r["survival"]) for r in curves if r["cohort"] == cohort)
        assert got == _product_limit(pairs)


def test_unnesting_the_snapshot_gives_back_the_long_tables(spark):
    root = data_dir("sf0.001")
    c = Cohort.from_tables(spark, root)
    nested = T.nested_cohort(c)
    unnested = nested.select("id", F.inline("biopsies"))
    long = c.biopsies.select("id", *[f for f in unnested.columns if f != "id"])
    assert unnested.exceptAll(long).count() == 0 and long.exceptAll(unnested).count() == 0
    labels = nested.groupBy("cohort").count().collect()
    assert sum(r["count"] for r in labels) == c.subjects.count()


def test_snapshot_reads_back_equal_and_by_label(spark):
    root = data_dir("sf0.001")
    snap = jobs.tidy_cohort(spark, root)
    fresh = T.nested_cohort(Cohort.from_tables(spark, root))
    assert snap.exceptAll(fresh).count() == 0 and fresh.exceptAll(snap).count() == 0
    g1 = snap.where("cohort = 'g1'")
    assert g1.count() == fresh.where("cohort = 'g1'").count()


def test_results_do_not_depend_on_chunks_or_hot_keys(spark):
    root = data_dir("odd")
    base = Cohort.from_tables(spark, root)
    tiny = Cohort.from_tables(spark, root, chunk_rows=64, hot_rows=1)
    for name in ("biopsies", "treatments", "labels", "family"):
        a, b = getattr(base, name), getattr(tiny, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_manifest_matches_hashlib(spark):
    folder = Path(tempfile.mkdtemp(prefix="manifest-"))
    (folder / "a").mkdir()
    (folder / "a" / "b").mkdir()
    (folder / "empty").mkdir()
    files = {"x.bin": os.urandom(3000), "a/_SUCCESS": b"", "a/b/.part.crc": b"crc", "a/b/data": os.urandom(70_000)}
    for rel, content in files.items():
        (folder / rel).write_bytes(content)
    got = {r["path"]: (r["bytes"], r["md5"]) for r in file_manifest(spark, str(folder)).collect()}
    assert got == {rel: (len(c), hashlib.md5(c).hexdigest()) for rel, c in files.items()}


def test_sketches_stay_within_their_error(spark):
    root = data_dir("sf0.01")
    exact = {
        r["site"]: r["n"]
        for r in Cohort.from_tables(spark, root).typed.groupBy("site").agg(F.count_distinct("id").alias("n")).collect()
    }
    for r in jobs.approx_subjects_by_site(spark, root).collect():
        assert abs(r["approx_subjects"] - exact[r["site"]]) <= 0.05 * exact[r["site"]]
    c = Cohort.from_tables(spark, root)
    values = {}
    for r in c.subjects.join(c.first_biopsy, "id").where("first_psa is not null").select("site", "first_psa").collect():
        values.setdefault(r["site"], []).append(r["first_psa"])
    for r in jobs.approx_first_psa_quantiles_by_site(spark, root).collect():
        vals = sorted(values[r["site"]])
        n = len(vals)
        assert r["n"] == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_quoted_line_break_stays_in_its_cell(spark, tmp_path):
    """A made-up export whose note spans two lines."""
    (tmp_path / "s001").mkdir()
    names = [c.name for c in DICTIONARY]
    note = ",".join('"called,\nno answer"' if n == "last_fu_origin" else "1" if n == "id" else "" for n in names)
    (tmp_path / "s001" / "a.csv").write_text(",".join(names) + "\n" + note + "\n" + ",".join(["2"] + [""] * 16) + "\n")
    rows = read_sheet_csv(spark, str(tmp_path), DICTIONARY).orderBy("row_no").collect()
    assert [(r["id"], r["last_fu_origin"]) for r in rows] == [("1", "called,\nno answer"), ("2", None)]


def test_subjects_treated_before_entry_are_not_at_risk(edge):
    assert all(r["time"] is None or r["time"] >= 0 or r["event"] == 0 for r in V.treatment_time_table(edge).collect())


def test_reports_hold_the_hand_worked_values(edge):
    got = {(r["section"], r["level"], r["stat"]): r["value"] for r in R.report(edge, R.BASELINE_SECTIONS).collect()}
    assert got["age", None, "mean"] == 63.33
    assert got["family_history", "true", "n"] == 2
    cells = {(r["heading"], r["subheading"]): r["cell"] for r in R.publication_table(edge, R.BASELINE_SECTIONS).collect()}
    assert cells["family_history", "True"] == "2 (28.57)"
    follow = {(r["section"], r["level"], r["stat"]): r["value"] for r in R.report(edge, R.FOLLOWUP_SECTIONS).collect()}
    assert follow["max_grade", "1", "n"] == 4
    assert R.publication_table(edge, R.FOLLOWUP_SECTIONS).where("heading = 'max_grade'").count() == 3


def test_archived_reports_leave_unknown_values_out(edge):
    got = {(r["section"], r["level"], r["stat"]): r["value"] for r in R.archived_baseline(edge).collect()}
    assert got["age", None, "mean"] == pytest.approx(380 / 6)
    assert got["ethnicity", "caucasian", "n"] == 3 and got["ethnicity", "latin", "pct"] == pytest.approx(100 / 6)
    assert got["family_history", None, "n"] == 2 and got["family_history", None, "pct"] == pytest.approx(200 / 7)
    assert got["first_grade", "1", "n"] == 5
    follow = {(r["section"], r["level"], r["stat"]): r["value"] for r in R.archived_followup(edge).collect()}
    assert follow["followup_length", None, "median"] == 5.0
    assert follow["first_treatment", "rp", "n"] == 2


def test_written_csv_reads_back_with_na_for_null(spark, tmp_path):
    write_csv(spark.createDataFrame([(1, None), (2, "x")], "a int, b string"), str(tmp_path / "out"))
    rows = spark.read.option("header", True).csv(str(tmp_path / "out")).collect()
    assert sorted(tuple(r) for r in rows) == [("1", "NA"), ("2", "x")]


def test_upgrades_lie_between_the_last_clear_biopsy_and_the_next(edge):
    """Worked out by hand: only subjects 1 and 5 are upgraded, at their second biopsy."""
    found = {r["id"]: (r["left"], r["right"]) for r in V.upgrade_intervals(edge).collect()}
    assert found == {1: (0.0, 2.0), 2: (0.0, None), 3: (pytest.approx(2 + 1 / 365, abs=0.003), None), 5: (0.0, 4.0), 6: (0.0, None), 7: (0.0, None)}


def test_grade_shares_of_the_small_sheet(edge):
    """Seven subjects start in grade 1 (six) or 2 (one); subject 1 goes to 3 after 2 years and to 2 after 3, subject 5 to 2 after 4."""
    rows = {(r["time"], r["grade"]): tuple(r)[2:] for r in V.grade_occupancy(edge).collect()}
    assert rows[0.0, 1] == (6, 0, 0, pytest.approx(6 / 7)) and rows[0.0, 2] == (1, 0, 0, pytest.approx(1 / 7))
    assert rows[2.0, 1][1:3] == (1, 0) and rows[2.0, 3][1:3] == (0, 1)
    assert rows[3.0, 3] == (1, 1, 0, pytest.approx(0)) and rows[3.0, 2][2] == 1
    assert {t for t, _ in rows} == {0.0, 2.0, 3.0, 4.0}
    for time in {t for t, _ in rows}:
        assert sum(row[3] for (t, _), row in rows.items() if t == time) == pytest.approx(1)
