"""Baseline and follow-up tables of the study, and the archived analyses.

Baseline tables describe every subject (untrimmed history). Follow-up tables describe the
grade-1 cohort (``g1``) on its trimmed biopsy history. Percentages of subject tables use
the subject count of the population described as denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import is_in, years_between
from cohortkit.operators.events import strict_min
from cohortkit.operators.stats import QUARTILES, exact_quantiles, frequency, mean_sd, median_limits, median_range, prevalence, with_share
from cohortkit.plans import study as S
from cohortkit.plans.cohort import Cohort, _all_null
from cohortkit.plans.tables import first_line_treatment, grade_transitions, subject_features

# ---- baseline: every subject ---------------------------------------------------------


def baseline_age(c: Cohort) -> DataFrame:
    return mean_sd(c.subjects, "age_dx")


def baseline_ethnicity(c: Cohort) -> DataFrame:
    return frequency(c.subjects, "eth")


def baseline_family_history(c: Cohort) -> DataFrame:
    flags = c.subjects.select(S.KEY).join(c.family_flags, S.KEY, "left").select(
        F.coalesce("has_first_degree", F.lit(False)).alias("has_first_degree")
    )
    return frequency(flags, "has_first_degree")


def _first_biopsy_of_subjects(c: Cohort) -> DataFrame:
    return c.subjects.select(S.KEY).join(c.first_biopsy, S.KEY, "left")


def baseline_first_psa(c: Cohort) -> DataFrame:
    return exact_quantiles(_first_biopsy_of_subjects(c), "first_psa", QUARTILES)


def baseline_first_grade(c: Cohort) -> DataFrame:
    return frequency(c.labels, "first_grade")


def baseline_first_cores(c: Cohort) -> DataFrame:
    return frequency(_first_biopsy_of_subjects(c), "first_cores")


def baseline_first_density(c: Cohort) -> DataFrame:
    return frequency(_first_biopsy_of_subjects(c).select(F.col("density_band").alias("band")), "band")


def relatedness_prevalence(c: Cohort) -> DataFrame:
    known = c.relatives.where(F.col("degree").isNotNull())
    return prevalence(known, S.KEY, "degree", c.subject_count, n="n_subjects")


def baseline_age_by_site(c: Cohort) -> DataFrame:
    return c.subjects.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_subjects"),
        F.avg(F.col("age_dx").cast("double")).alias("mean"),
        F.stddev_samp(F.col("age_dx").cast("double")).alias("sd"),
    )


def approx_first_psa_quantiles_by_site(c: Cohort, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of first-biopsy marker level per site from a bounded-size sketch.

    ``percentile_approx`` keeps a sketch per site whose rank error is at most n / accuracy,
    and always returns a value present in the data."""
    per = c.subjects.select(S.KEY, "site").join(c.first_biopsy.select(S.KEY, "first_psa"), S.KEY).where(
        F.col("first_psa").isNotNull()
    )
    q = F.percentile_approx("first_psa", [0.25, 0.5, 0.75], accuracy)
    return per.groupBy("site").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "site", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def approx_subjects_by_site(c: Cohort, rsd: float = 0.01) -> DataFrame:
    """Distinct subject ids per site from a HyperLogLog++ sketch (relative standard error ``rsd``)."""
    return c.typed.groupBy("site").agg(
        F.round(F.approx_count_distinct(S.KEY, rsd)).cast("bigint").alias("approx_subjects")
    )


# ---- follow-up: grade-1 cohort -------------------------------------------------------


def _g1(c: Cohort, df: DataFrame) -> DataFrame:
    return df.join(c.ids_in(S.G1), S.KEY, "left_semi")


def followup_length(c: Cohort) -> DataFrame:
    """G1 cohort size and quartiles of its recorded follow-up years."""
    subjects = _g1(c, c.subjects)
    size = subjects.agg(F.count(F.lit(1)).alias("n"))
    quart = exact_quantiles(subjects, "fu_years", QUARTILES)
    # Both are one-row global aggregates; stack and fold them into one row without a join.
    stacked = size.unionByName(quart, allowMissingColumns=True)
    return stacked.agg(
        F.max("n").cast("bigint").alias("n"), F.max("median").alias("median"), F.max("q1").alias("q1"), F.max("q3").alias("q3")
    )


def _biopsy_counts(c: Cohort) -> DataFrame:
    return c.g1_trimmed.where(~_all_null(S.BIOPSY_FIELDS)).groupBy(S.KEY).agg(F.count(F.lit(1)).alias("n"))


def biopsy_count_summary(c: Cohort) -> DataFrame:
    return median_range(_biopsy_counts(c), "n").select("median", F.col("max").cast("int"), F.col("min").cast("int"))


def _g1_gaps(c: Cohort) -> DataFrame:
    from cohortkit.plans.tables import biopsy_gaps

    return biopsy_gaps(c).where(F.col("cohort") == S.G1)


def biopsy_interval_summary(c: Cohort) -> DataFrame:
    return exact_quantiles(_g1_gaps(c), "gap_years", QUARTILES)


def treatment_uptake(c: Cohort) -> DataFrame:
    return prevalence(_g1(c, c.treatments), S.KEY, "trt_mod", c.g1_count)


def _summary(per_subject: DataFrame, col: str) -> DataFrame:
    return median_range(per_subject, col, count_as="n_subjects").select("n_subjects", "median", "max", "min")


def _upgrade_years(c: Cohort) -> DataFrame:
    upgraded = F.col("grade").isNotNull() & (F.col("grade") != 1)
    per = c.g1_trimmed.groupBy(S.KEY).agg(
        strict_min("biopsy_date").alias("start"),
        F.when(F.count(F.when(upgraded, F.col("biopsy_date"))) > 0, strict_min("biopsy_date", upgraded)).alias("upgrade"),
    )
    return per.select(S.KEY, years_between("start", "upgrade").alias("years")).where(~is_in("years", [0.0, None]))


def time_to_upgrade_summary(c: Cohort) -> DataFrame:
    return _summary(_upgrade_years(c), "years")


def max_grade_table(c: Cohort) -> DataFrame:
    per = c.g1_trimmed.groupBy(S.KEY).agg(F.max("grade").cast("int").alias("max_grade"))
    return frequency(per, "max_grade")


def upgrade_grade_table(c: Cohort) -> DataFrame:
    per = c.g1_trimmed.groupBy(S.KEY).agg(
        F.when(F.max("grade") == 1, F.lit(1)).otherwise(F.min(F.when(F.col("grade").between(2, 5), F.col("grade")))).cast("int").alias("next_grade")
    )
    return frequency(per, "next_grade")


def _g1_first_treatment(c: Cohort) -> DataFrame:
    return _g1(c, c.treatments).groupBy(S.KEY).agg(strict_min("trt_date").alias("first_trt"))


def _treatment_waits(c: Cohort) -> DataFrame:
    first = _g1_first_treatment(c).where(F.col("first_trt").isNotNull())
    bio = c.g1_trimmed.where(F.col("biopsy_date").isNotNull()).select(S.KEY, "biopsy_date")
    before = F.when(F.col("biopsy_date") < F.col("first_trt"), F.col("biopsy_date"))
    per = first.join(bio, S.KEY, "left").groupBy(S.KEY, "first_trt").agg(F.max(before).alias("last_biopsy"))
    return per.select(S.KEY, years_between("last_biopsy", "first_trt").alias("wait"))


def treatment_wait_summary(c: Cohort) -> DataFrame:
    return _summary(_treatment_waits(c), "wait")


def _treatment_years(c: Cohort) -> DataFrame:
    first_bio = c.g1_trimmed.groupBy(S.KEY).agg(strict_min("biopsy_date").alias("first_biopsy"))
    per = _g1_first_treatment(c).join(first_bio, S.KEY, "inner")
    return per.select(S.KEY, years_between("first_biopsy", "first_trt").alias("years"))


def time_to_treatment_summary(c: Cohort) -> DataFrame:
    return _summary(_treatment_years(c), "years")


def followup_values(c: Cohort) -> DataFrame:
    """The values of G1 subjects behind each median of the follow-up report: ``section``, id and ``value``.

    Every section has a row without a subject and value, so that none is missing from what is made of it."""
    parts = {
        "followup_length": (_g1(c, c.subjects), "fu_years"),
        "biopsy_count": (_biopsy_counts(c), "n"),
        "biopsy_interval": (_g1_gaps(c), "gap_years"),
        "time_to_upgrade": (_upgrade_years(c), "years"),
        "treatment_wait": (_treatment_waits(c), "wait"),
        "time_to_treatment": (_treatment_years(c), "years"),
    }
    stacked = c.g1_count.select(F.explode(F.array(*map(F.lit, parts))).alias("section"), F.lit(None).cast("long").alias(S.KEY), F.lit(None).cast("double").alias("value"))
    for section, (rows, col) in parts.items():
        stacked = stacked.union(rows.select(F.lit(section), S.KEY, F.col(col).cast("double")))
    return stacked


def followup_median_limits(c: Cohort, values: DataFrame) -> DataFrame:
    """The medians of ``followup_values`` with the 95% limits that resampling subjects gives them."""
    medians = exact_quantiles(values, "value", {"median": 0.5}, ["section"], count_as="n_values", all_groups=True)
    limits = median_limits(values, S.KEY, "value", ["section"], c.g1_count.scalar())
    return medians.join(limits, "section", "left").select("section", "n_values", "median", "lower", "upper")


def first_treatment_table(c: Cohort) -> DataFrame:
    return frequency(_g1(c, first_line_treatment(c)).select("first_line"), "first_line")


# ---- archived analyses: every subject ------------------------------------------------


def biopsy_counts_by_origin(c: Cohort) -> DataFrame:
    rows = c.biopsies.where(F.col("biopsy_date").isNotNull() & F.col("origin_raw").isNotNull())
    per = rows.groupBy(S.KEY, F.col("origin_raw").alias("origin")).agg(F.count(F.lit(1)).alias("n"))
    return median_range(per, "n", by=["origin"], count_as="n_subjects").select(
        "origin", "n_subjects", "median", F.col("max").cast("bigint"), F.col("min").cast("bigint")
    )


def upgrade_events_by_grade(c: Cohort) -> DataFrame:
    rises = grade_transitions(c).where(F.col("kind") == "rise")
    counts = rises.groupBy("grade").agg(F.count(F.lit(1)).alias("n_events"))
    return with_share(counts, "n_events", c.subject_count, "n")


def _earliest_treatment_rows(c: Cohort) -> DataFrame:
    """Treatment rows on each subject's earliest treatment date, ties kept."""
    rows = c.treatment_rows
    first = rows.groupBy(S.KEY).agg(F.min("trt_date").alias("_first")).where(F.col("_first").isNotNull())
    return rows.join(first, S.KEY).where(F.col("trt_date") == F.col("_first")).select(S.KEY, S.ORDER, "trt_date", "trt_mod")


def treatment_wait_by_modality(c: Cohort) -> DataFrame:
    first = _earliest_treatment_rows(c)
    anchors = first.groupBy(S.KEY).agg(F.min("trt_date").alias("first_date"))
    diag = c.biopsies.where(
        (F.col("origin_raw") == S.DIAGNOSTIC_ORIGIN) & F.col("biopsy_date").isNotNull()
    ).select(S.KEY, "biopsy_date")
    before = F.when(F.col("biopsy_date") < F.col("first_date"), F.col("biopsy_date"))
    last = anchors.join(diag, S.KEY, "left").groupBy(S.KEY, "first_date").agg(F.max(before).alias("last_diag"))
    waits = first.join(last, S.KEY).select(
        "trt_mod", years_between("last_diag", "first_date", basis="fixed").alias("wait")
    )
    return median_range(waits, "wait", by=["trt_mod"], count_as="n", all_groups=True).select("trt_mod", "n", "median", "min", "max")


def earliest_treatment_mix(c: Cohort) -> DataFrame:
    counts = _earliest_treatment_rows(c).groupBy("trt_mod").agg(F.count(F.lit(1)).alias("n"))
    return with_share(counts, "n", c.subject_count, "n")


__all__ = [
    "approx_first_psa_quantiles_by_site",
    "approx_subjects_by_site",
    "baseline_age",
    "baseline_age_by_site",
    "baseline_ethnicity",
    "baseline_family_history",
    "baseline_first_cores",
    "baseline_first_density",
    "baseline_first_grade",
    "baseline_first_psa",
    "biopsy_count_summary",
    "biopsy_counts_by_origin",
    "biopsy_interval_summary",
    "earliest_treatment_mix",
    "first_treatment_table",
    "followup_length",
    "max_grade_table",
    "relatedness_prevalence",
    "subject_features",
    "time_to_treatment_summary",
    "time_to_upgrade_summary",
    "treatment_uptake",
    "treatment_wait_by_modality",
    "treatment_wait_summary",
    "upgrade_events_by_grade",
    "upgrade_grade_table",
]
