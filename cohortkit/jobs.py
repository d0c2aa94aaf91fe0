"""Runnable jobs: each takes a Spark session and the folder holding the sheet tables
(``sheet_rows``, ``sheet_columns`` and ``kin_degrees`` as Parquet) and returns a DataFrame.

Jobs that persist something (snapshots, CSV or JSON exports, quarantine tables) write below a
fresh folder of the session's shared output root (see ``cohortkit.session``) and return the
result read back from what they wrote, which also cuts the lineage of the returned frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans import analysis as A
from cohortkit.plans import exports as X
from cohortkit.plans import identity as I
from cohortkit.plans import markers as M
from cohortkit.plans import reports as R
from cohortkit.plans import survival as V
from cohortkit.plans import tables as T
from cohortkit.plans.cohort import Cohort
from cohortkit.plans.snapshot import time_to_event_from_snapshot
from cohortkit.session import new_output_dir, working_dir
from cohortkit.sources.manifest import file_manifest
from cohortkit.sources.sinks import load_snapshot, save_snapshot, write_csv, write_nested_json


def _cohort(spark: SparkSession, root: str) -> Cohort:
    return Cohort.from_tables(spark, root)


def _persisted(spark: SparkSession, df: DataFrame, path: str, partition_by=()) -> DataFrame:
    save_snapshot(df, path, partition_by)
    return load_snapshot(spark, path).select(*df.columns)


# ---- ingest and cleaning ------------------------------------------------------------


def clean_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet row typed by the column dictionary and cleaned, in export order."""
    return T.clean_sheet(_cohort(spark, root))


def negative_value_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows holding a negative number before masking, for review."""
    return T.negative_value_audit(_cohort(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows before the first subject id of their export file."""
    return T.orphan_rows(_cohort(spark, root))


def repeated_subject_ids(spark: SparkSession, root: str) -> DataFrame:
    """Subject ids heading more than one block."""
    return T.repeated_subject_ids(_cohort(spark, root))


def stray_header_values(spark: SparkSession, root: str) -> DataFrame:
    """Continuation rows that carry subject fields."""
    return T.stray_header_values(_cohort(spark, root))


def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, extremes and interquartile range of each numeric column before masking."""
    return T.numeric_profile(_cohort(spark, root))


def site_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per site: rows, files, subjects and flagged data problems."""
    return T.site_quality_summary(_cohort(spark, root))


def sheet_type_check(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet column, the values that do not fit its declared type."""
    return T.sheet_type_check(_cohort(spark, root))


def archived_flat_table(spark: SparkSession, root: str) -> DataFrame:
    """Flat sheet with filled ids, record numbers and relatedness degree, written as a snapshot."""
    df = T.archived_flat_table(_cohort(spark, root))
    return _persisted(spark, df, new_output_dir(spark, "archived_flat_table"))


# ---- long and per-subject tables ------------------------------------------------------


def subject_table(spark: SparkSession, root: str) -> DataFrame:
    """One demographic row per subject from its first header row."""
    return T.subject_table(_cohort(spark, root))


def family_events(spark: SparkSession, root: str) -> DataFrame:
    """Relatives with the disease, one row each, plus placeholders."""
    return T.family_events(_cohort(spark, root))


def biopsy_events(spark: SparkSession, root: str) -> DataFrame:
    """Biopsies in event order with origins recoded."""
    return T.biopsy_events(_cohort(spark, root))


def reading_events(spark: SparkSession, root: str) -> DataFrame:
    """Marker readings nearest to biopsies, in date order."""
    return T.reading_events(_cohort(spark, root))


def treatment_events(spark: SparkSession, root: str) -> DataFrame:
    """Treatments with hormone labels merged and exact repeats removed."""
    return T.treatment_events(_cohort(spark, root))


def cohort_labels(spark: SparkSession, root: str) -> DataFrame:
    """g1, gx or ungraded per subject by the first known grade."""
    return T.cohort_labels(_cohort(spark, root))


def trimmed_biopsies(spark: SparkSession, root: str) -> DataFrame:
    """Biopsy history of graded subjects without leading ungraded biopsies."""
    return T.trimmed_biopsies(_cohort(spark, root))


def relatives_with_degree(spark: SparkSession, root: str) -> DataFrame:
    """Relatives with their degree of relatedness from the lookup."""
    return T.relatives_with_degree(_cohort(spark, root))


def subject_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-subject features from the untrimmed history."""
    with working_dir(spark, "subject_features") as work:
        return _persisted(spark, T.subject_features(_cohort(spark, root).persist(work)), new_output_dir(spark, "subject_features"))


def biopsy_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Calendar years between consecutive trimmed biopsies."""
    return T.biopsy_gaps(_cohort(spark, root))


def grade_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Grade change of each dated biopsy from the previous one."""
    return T.grade_transitions(_cohort(spark, root))


def first_line_treatment(spark: SparkSession, root: str) -> DataFrame:
    """First-line treatment per subject with bridging."""
    return T.first_line_treatment(_cohort(spark, root))


def last_biopsy_before_treatment(spark: SparkSession, root: str) -> DataFrame:
    """Last biopsy strictly before first treatment and the wait in calendar years."""
    return T.last_biopsy_before_treatment(_cohort(spark, root))


def first_biopsy_all_ties(spark: SparkSession, root: str) -> DataFrame:
    """All biopsies on each subject's earliest biopsy date."""
    return T.first_biopsy_all_ties(_cohort(spark, root))


def biopsy_readings_paired(spark: SparkSession, root: str) -> DataFrame:
    """Biopsies with the reading on the same sheet row."""
    return T.biopsy_readings_paired(_cohort(spark, root))


def subject_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Relatives, biopsies, readings and treatments per subject, zeros kept."""
    return T.subject_event_counts(_cohort(spark, root))


def cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Subjects per cohort label and overall."""
    return T.cohort_sizes(_cohort(spark, root))


def biopsy_latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """Biopsies with the subject's most recent marker reading."""
    return M.biopsy_latest_reading(_cohort(spark, root))


def marker_doubling_time(spark: SparkSession, root: str) -> DataFrame:
    """Marker growth per subject before treatment."""
    return M.marker_doubling_time(_cohort(spark, root))


def subject_timeline(spark: SparkSession, root: str) -> DataFrame:
    """One merged event log per subject."""
    return M.subject_timeline(_cohort(spark, root))


# ---- nested cohort snapshot -----------------------------------------------------------


def write_tidy_cohort(c: Cohort, out: str) -> dict[str, str]:
    """Write the nested cohort partitioned by label plus the ingest's side tables."""
    paths = {
        "cohort": f"{out}/cohort",
        "negative_value_audit": f"{out}/negative_value_audit",
        "orphan_rows": f"{out}/orphan_rows",
        "repeated_subject_ids": f"{out}/repeated_subject_ids",
    }
    save_snapshot(T.negative_value_audit(c), paths["negative_value_audit"])
    save_snapshot(T.orphan_rows(c), paths["orphan_rows"])
    save_snapshot(T.repeated_subject_ids(c), paths["repeated_subject_ids"])
    save_snapshot(T.nested_cohort(c), paths["cohort"], partition_by=["cohort"])
    return paths


def tidy_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Clean nested row per subject with its cohort label, persisted partitioned by label."""
    out = new_output_dir(spark, "tidy_cohort")
    with working_dir(spark, "tidy_cohort") as work:
        c = _cohort(spark, root).persist(work, ["subjects", "family", "biopsies", "readings", "treatments", "labels"])
        columns = T.nested_cohort(c).columns
        paths = write_tidy_cohort(c, out)
    return load_snapshot(spark, paths["cohort"]).select(*columns)


def spelling_suggestions(spark, root):
    """Dictionary entries that unmatched relatives and treatments may be misspellings of."""
    return T.spelling_suggestions(_cohort(spark, root))


# ---- baseline tables ------------------------------------------------------------------


def baseline_age(spark, root):
    """Mean and sample sd of age at diagnosis."""
    return A.baseline_age(_cohort(spark, root))


def baseline_ethnicity(spark, root):
    """Subjects per recoded ethnic group."""
    return A.baseline_ethnicity(_cohort(spark, root))


def baseline_family_history(spark, root):
    """Subjects with and without a first-degree family history."""
    return A.baseline_family_history(_cohort(spark, root))


def baseline_first_psa(spark, root):
    """Quartiles of the marker level on the first biopsy."""
    return A.baseline_first_psa(_cohort(spark, root))


def baseline_first_grade(spark, root):
    """Subjects per first known grade group."""
    return A.baseline_first_grade(_cohort(spark, root))


def baseline_first_cores(spark, root):
    """Subjects per positive-core count on the first biopsy."""
    return A.baseline_first_cores(_cohort(spark, root))


def baseline_first_density(spark, root):
    """Subjects per marker density band on the first biopsy."""
    return A.baseline_first_density(_cohort(spark, root))


def relatedness_prevalence(spark, root):
    """Share of subjects with a relative of each degree."""
    return A.relatedness_prevalence(_cohort(spark, root))


def baseline_age_by_site(spark, root):
    """Subjects and age summary per site."""
    return A.baseline_age_by_site(_cohort(spark, root))


def approx_first_psa_quantiles_by_site(spark, root):
    """Sketch-based quartiles of first marker level per site."""
    return A.approx_first_psa_quantiles_by_site(_cohort(spark, root))


def approx_subjects_by_site(spark, root):
    """Sketch-based distinct subject count per site."""
    return A.approx_subjects_by_site(_cohort(spark, root))


# ---- follow-up tables -----------------------------------------------------------------


def followup_length(spark, root):
    """G1 cohort size and quartiles of follow-up years."""
    return A.followup_length(_cohort(spark, root))


def biopsy_count_summary(spark, root):
    """Median, max and min biopsies per G1 subject."""
    return A.biopsy_count_summary(_cohort(spark, root))


def biopsy_interval_summary(spark, root):
    """Quartiles of pooled gaps between G1 biopsies."""
    return A.biopsy_interval_summary(_cohort(spark, root))


def treatment_uptake(spark, root):
    """Share of G1 subjects ever given each modality."""
    return A.treatment_uptake(_cohort(spark, root))


def time_to_upgrade_summary(spark, root):
    """Years from first biopsy to first upgrade among G1 upgraders."""
    return A.time_to_upgrade_summary(_cohort(spark, root))


def max_grade_table(spark, root):
    """G1 subjects per highest grade reached."""
    return A.max_grade_table(_cohort(spark, root))


def upgrade_grade_table(spark, root):
    """G1 subjects per lowest grade above 1."""
    return A.upgrade_grade_table(_cohort(spark, root))


def treatment_wait_summary(spark, root):
    """Years from last biopsy before first treatment to that treatment, G1."""
    return A.treatment_wait_summary(_cohort(spark, root))


def time_to_treatment_summary(spark, root):
    """Years from first biopsy to first treatment, G1."""
    return A.time_to_treatment_summary(_cohort(spark, root))


def followup_median_limits(spark, root):
    """The medians of the follow-up report with 95% confidence limits."""
    out = new_output_dir(spark, "followup_median_limits")
    with working_dir(spark, "followup_median_limits") as work:
        c = _cohort(spark, root).persist(work, FOLLOWUP_TABLES)
        values = _persisted(spark, A.followup_values(c), f"{work}/values")
        return _persisted(spark, A.followup_median_limits(c, values), f"{out}/table")


def first_treatment_table(spark, root):
    """G1 subjects per first-line treatment."""
    return A.first_treatment_table(_cohort(spark, root))


def biopsy_counts_by_origin(spark, root):
    """Biopsies per subject for each raw procedure origin."""
    return A.biopsy_counts_by_origin(_cohort(spark, root))


def upgrade_events_by_grade(spark, root):
    """Upward grade steps per destination grade."""
    return A.upgrade_events_by_grade(_cohort(spark, root))


def treatment_wait_by_modality(spark, root):
    """Years since the last diagnostic biopsy per first modality."""
    return A.treatment_wait_by_modality(_cohort(spark, root))


def earliest_treatment_mix(spark, root):
    """Modalities on each subject's earliest treatment date."""
    return A.earliest_treatment_mix(_cohort(spark, root))


# ---- survival -------------------------------------------------------------------------


def time_to_event_table(spark, root):
    """Start, end, event and years per G1 subject."""
    return V.time_to_event_table(_cohort(spark, root))


def upgrade_free_survival(spark, root, snapshot: str | None = None):
    """Kaplan-Meier curve of the G1 cohort, read from the g1 part of a cohort snapshot.

    ``snapshot`` names one written before; without it the cohort is written first."""
    if snapshot is None:
        snapshot = f"{new_output_dir(spark, 'upgrade_free_survival')}/cohort"
        with working_dir(spark, "upgrade_free_survival") as work:
            save_snapshot(T.nested_cohort(_cohort(spark, root).persist(work)), snapshot, partition_by=["cohort"])
    g1 = load_snapshot(spark, snapshot, where={"cohort": "g1"})
    return V.upgrade_free_survival(time_to_event_from_snapshot(g1))


def km_risk_table(spark, root):
    """Numbers at risk at each whole year."""
    return V.km_risk_table(V.time_to_event_table(_cohort(spark, root)))


def km_curve_points(spark, root):
    """Step segments of the survival curve."""
    return V.km_curve_points(V.time_to_event_table(_cohort(spark, root)))


def km_median_time(spark, root):
    """Median upgrade-free time with subject and event counts."""
    return V.km_median_time(V.time_to_event_table(_cohort(spark, root)))


def km_curve_by_site(spark, root):
    """Survival curve per exporting site."""
    c = _cohort(spark, root)
    return V.km_curve_by_site(c, V.time_to_event_table(c))


def site_upgrade_comparison(spark, root):
    """Log-rank test of upgrade-free survival between sites."""
    c = _cohort(spark, root)
    return V.site_upgrade_comparison(c, V.time_to_event_table(c))


def surveillance_exit_incidence(spark, root):
    """Cumulative incidence of upgrade and treatment as competing exits."""
    c = _cohort(spark, root)
    return V.surveillance_exit_incidence(c, V.time_to_event_table(c))


def upgrade_risk_model(spark, root):
    """Hazard ratios of baseline traits for an upgrade in the grade-1 cohort."""
    c = _cohort(spark, root)
    return V.upgrade_risk_model(c, V.time_to_event_table(c))


def upgrade_interval_survival(spark, root):
    """Upgrade-free survival with upgrades known to lie between two biopsies."""
    with working_dir(spark, "upgrade_interval_survival") as work:
        return V.upgrade_interval_survival(_cohort(spark, root).persist(work))


def grade_occupancy(spark, root):
    """Share of subjects in each grade over time."""
    return V.grade_occupancy(_cohort(spark, root))


def treatment_free_survival(spark, root):
    """Kaplan-Meier curve of the G1 cohort with first treatment as the event."""
    return V.treatment_free_survival(_cohort(spark, root))


def progression_free_by_cohort(spark, root):
    """Progression-free curve of the g1 and gx cohorts, each computed on its own subjects."""
    return V.progression_free_by_cohort(_cohort(spark, root))


# ---- reports --------------------------------------------------------------------------


#: Tables that the sections of each report read more than once.
BASELINE_TABLES = ("subjects", "family", "biopsies", "labels")
FOLLOWUP_TABLES = ("subjects", "biopsies", "treatments", "labels")


def _report_job(spark, root, name, build, sections, tables):
    out = new_output_dir(spark, name)
    with working_dir(spark, name) as work:
        table = _persisted(spark, build(_cohort(spark, root).persist(work, tables), sections), f"{out}/table")
    write_csv(table, f"{out}/csv")
    return table


def baseline_report(spark, root):
    """Seven baseline tables stacked, rounded, written as CSV."""
    return _report_job(spark, root, "baseline_report", R.report, R.BASELINE_SECTIONS, BASELINE_TABLES)


def followup_report(spark, root):
    """Ten follow-up tables stacked, rounded, written as CSV."""
    return _report_job(spark, root, "followup_report", R.report, R.FOLLOWUP_SECTIONS, FOLLOWUP_TABLES)


def baseline_publication_table(spark, root):
    """Baseline tables in publication layout, written as CSV."""
    return _report_job(spark, root, "baseline_publication_table", R.publication_table, R.BASELINE_SECTIONS, BASELINE_TABLES)


def followup_publication_table(spark, root):
    """Follow-up tables in publication layout, written as CSV."""
    return _report_job(spark, root, "followup_publication_table", R.publication_table, R.FOLLOWUP_SECTIONS, FOLLOWUP_TABLES)


def archived_baseline_report(spark, root):
    """Archived baseline tables of all subjects, unknown values left out, written as CSV."""
    return _archived_job(spark, root, "archived_baseline_report", R.archived_baseline, ("subjects", "biopsies"))


def archived_followup_report(spark, root):
    """Archived follow-up tables of all subjects on untrimmed histories, written as CSV."""
    return _archived_job(spark, root, "archived_followup_report", R.archived_followup, ("subjects", "biopsies"))


def _archived_job(spark, root, name, build, tables):
    out = new_output_dir(spark, name)
    with working_dir(spark, name) as work:
        table = _persisted(spark, build(_cohort(spark, root).persist(work, tables)), f"{out}/table")
    write_csv(table, f"{out}/csv")
    return table


# ---- exports --------------------------------------------------------------------------


def _view(spark, root, name) -> tuple[DataFrame, str]:
    out = new_output_dir(spark, name)
    with working_dir(spark, name) as work:
        view = _persisted(spark, X.export_view(_cohort(spark, root).persist(work)), f"{out}/view")
    return view, out


def export_nested_snapshot(spark, root):
    """Shareable nested view of every subject, persisted as a columnar snapshot."""
    return _view(spark, root, "export_nested_snapshot")[0]


def export_wide(spark, root, max_events: int = X.DEFAULT_MAX_EVENTS):
    """Wide export written as one CSV table; returns its cells. A subject with more than
    ``max_events`` treatments or biopsies stops the job, since its columns would be cut."""
    view, out = _view(spark, root, "export_wide")
    widths = X.wide_widths(view, max_events)
    write_csv(X.wide_table(view, widths=widths), f"{out}/wide")
    return X.export_wide_cells(view, widths=widths)


def export_split(spark, root):
    """Subject, treatment and biopsy files; returns the subject file's rows."""
    view, out = _view(spark, root, "export_split")
    write_csv(X.export_split_treatments(view), f"{out}/treatments")
    write_csv(X.export_split_biopsies(view), f"{out}/biopsies")
    subjects = X.export_split_subjects(view)
    write_csv(subjects, f"{out}/subjects")
    return subjects


def export_split_treatments(spark, root):
    """Treatment file of the split export."""
    view, out = _view(spark, root, "export_split_treatments")
    rows = X.export_split_treatments(view)
    write_csv(rows, f"{out}/treatments")
    return rows


def export_split_biopsies(spark, root):
    """Biopsy file of the split export."""
    view, out = _view(spark, root, "export_split_biopsies")
    rows = X.export_split_biopsies(view)
    write_csv(rows, f"{out}/biopsies")
    return rows


def export_nested_json(spark, root):
    """One JSON object per subject, written as JSON Lines."""
    view, out = _view(spark, root, "export_nested_json")
    write_nested_json(view, f"{out}/json")
    return X.export_nested_json(view)


def export_reidentification_risk(spark, root):
    """How few fields of the subject file single out each subject, to judge it before it is shared."""
    key, *fields = X.VIEW_SUBJECT
    return I.reidentification_risk(X.subject_file(_cohort(spark, root)), key, fields)


def shared_histories(spark, root):
    """Blocks of the sheet that describe the same person, found by the biopsies they share."""
    return I.shared_histories(_cohort(spark, root))


def input_file_manifest(spark, root):
    """Path, size and MD5 of every file of the stored sheet."""
    return file_manifest(spark, f"{root.rstrip('/')}/sheet_rows.parquet")

