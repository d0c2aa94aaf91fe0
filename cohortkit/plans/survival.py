"""Survival curves of the graded cohorts.

Upgrade-free survival: a grade-1 subject enters at the first graded biopsy and has the event
at the first biopsy whose grade is not 1; otherwise the subject is censored at the date of
last contact. Treatment does not censor.

Treatment-free survival uses the same entry and censoring with the first treatment as the
event. Progression-free survival by cohort follows every graded subject (g1 and gx) from the
first graded biopsy to the first biopsy graded above that entry grade.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions import years_between
from cohortkit.operators.events import strict_min
from cohortkit.operators.hazards import proportional_hazards
from cohortkit.operators.intervals import interval_survival
from cohortkit.operators.states import state_occupancy
from cohortkit.operators.survival import competing_incidence, curve_points, kaplan_meier, log_rank, median_time, risk_table
from cohortkit.plans import study as S
from cohortkit.plans.cohort import Cohort


def time_to_event_table(c: Cohort) -> DataFrame:
    """Per G1 subject: start, end, event flag (1 = upgrade) and calendar years."""
    graded = c.g1_trimmed.where(F.col("grade").isNotNull())
    upgraded = F.col("grade") != 1
    per = graded.groupBy(S.KEY).agg(
        F.min("biopsy_date").alias("start"), F.min(F.when(upgraded, F.col("biopsy_date"))).alias("upgrade")
    )
    event = F.when(F.col("upgrade").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    end = F.when(F.col("upgrade").isNotNull(), F.col("upgrade")).otherwise(F.col("last_fu"))
    return (
        c.ids_in(S.G1)
        .join(per, S.KEY, "left")
        .join(c.subjects.select(S.KEY, "last_fu"), S.KEY, "left")
        .select(S.KEY, "start", end.alias("end"), event.cast("int").alias("event"))
        .withColumn("time", years_between("start", "end"))
    )


def upgrade_free_survival(tte: DataFrame) -> DataFrame:
    return kaplan_meier(tte, "time", "event")


def km_risk_table(tte: DataFrame) -> DataFrame:
    return risk_table(tte, "time", "event")


def km_curve_points(tte: DataFrame) -> DataFrame:
    return curve_points(kaplan_meier(tte, "time", "event"))


def km_median_time(tte: DataFrame) -> DataFrame:
    """Subjects, events and the median upgrade-free time, in one row."""
    timed = tte.where(F.col("time").isNotNull())
    counts = timed.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_subjects"),
        F.sum(F.when(F.col("event") == 1, 1).otherwise(0)).cast("bigint").alias("n_events"),
    )
    med = median_time(kaplan_meier(timed, "time", "event"))
    # Two one-row aggregates, stacked and folded into one row without a join.
    return counts.unionByName(med, allowMissingColumns=True).agg(
        F.coalesce(F.max("n_subjects"), F.lit(0)).cast("bigint").alias("n_subjects"),
        F.coalesce(F.max("n_events"), F.lit(0)).cast("bigint").alias("n_events"),
        F.max("median_time").alias("median_time"),
    )


def km_curve_by_site(c: Cohort, tte: DataFrame) -> DataFrame:
    sited = tte.join(c.subjects.select(S.KEY, "site"), S.KEY, "left")
    return kaplan_meier(sited, "time", "event", by=["site"]).select(
        "site", "time", "n_risk", "n_event", "n_censor", "survival"
    )


def _timed(per: DataFrame, c: Cohort, event_date: str, has_event: Column) -> DataFrame:
    """Event rows end at ``event_date``, the others at last contact; time in calendar years."""
    end = F.when(has_event, F.col(event_date)).otherwise(F.col("last_fu"))
    return (
        per.join(c.subjects.select(S.KEY, "last_fu"), S.KEY, "left")
        .select(*[k for k in per.columns if k == "cohort"], S.KEY, "start", end.alias("end"),
                F.when(has_event, 1).otherwise(0).cast("int").alias("event"))
        .withColumn("time", years_between("start", "end"))
    )


def _entry(trimmed: DataFrame, by: list[str]) -> DataFrame:
    return trimmed.where(F.col("grade").isNotNull()).groupBy(S.KEY, *by).agg(F.min("biopsy_date").alias("start"))


def treatment_time_table(c: Cohort) -> DataFrame:
    """Per G1 subject: entry at the first graded biopsy, event at the first treatment, censored
    at last contact.

    A placeholder row (neither date nor modality) is not a treatment. A subject with a
    treatment of unknown date has an unknown event time, so ``time`` is null and the curve
    leaves the subject out rather than guess. A subject treated before entry was never at risk
    and is left out altogether."""
    real = c.treatments.where(F.col("trt_date").isNotNull() | F.col("trt_mod").isNotNull())
    first = real.groupBy(S.KEY).agg(strict_min("trt_date").alias("first_trt"), F.lit(True).alias("_treated"))
    per = c.ids_in(S.G1).join(_entry(c.g1_trimmed, []), S.KEY, "left").join(first, S.KEY, "left")
    per = per.where(F.coalesce(F.col("first_trt") >= F.col("start"), F.lit(True)))
    return _timed(per, c, "first_trt", F.col("_treated").isNotNull())


def treatment_free_survival(c: Cohort) -> DataFrame:
    """Kaplan-Meier curve of the G1 cohort with first treatment as the event."""
    return kaplan_meier(treatment_time_table(c), "time", "event")


def progression_time_table(c: Cohort) -> DataFrame:
    """Per graded subject: cohort, entry at the first graded biopsy, event at the first biopsy
    graded above the entry grade, censored at last contact. Biopsies without a date do not
    count as events, as in the upgrade-free table."""
    trimmed = c.trimmed.join(c.labels.select(S.KEY, "first_grade"), S.KEY)
    above = F.col("grade") > F.col("first_grade")
    prog = trimmed.groupBy(S.KEY).agg(F.min(F.when(above, F.col("biopsy_date"))).alias("progression"))
    per = _entry(c.trimmed, ["cohort"]).join(prog, S.KEY, "left")
    return _timed(per, c, "progression", F.col("progression").isNotNull())


def progression_free_by_cohort(c: Cohort) -> DataFrame:
    """Progression-free curve of each graded cohort, to compare g1 with gx."""
    return kaplan_meier(progression_time_table(c), "time", "event", by=["cohort"])


def site_upgrade_comparison(c: Cohort, tte: DataFrame) -> DataFrame:
    """Log-rank test of upgrade-free survival between exporting sites."""
    return log_rank(tte.join(c.subjects.select(S.KEY, "site"), S.KEY, "left"), "site")


def surveillance_exit_incidence(c: Cohort, tte: DataFrame) -> DataFrame:
    """Cumulative incidence of leaving surveillance by upgrade or by treatment, whichever is first.

    An upgrade on the day of a treatment counts as an upgrade. Subjects treated before entry, or
    at an unknown date, are left out."""
    treated = c.treatment_rows.groupBy(S.KEY).agg(F.min("trt_date").alias("treated"), F.bool_or(F.col("trt_date").isNull()).alias("_undated"))
    upgrade = F.when(F.col("event") == 1, F.col("end"))
    cause = F.when(upgrade <= F.coalesce("treated", upgrade), "upgrade").when(F.col("treated").isNotNull(), "treated")
    exits = (
        tte.join(treated, S.KEY, "left")
        .where(~F.coalesce("_undated", F.lit(False)) & F.coalesce(F.col("treated") >= F.col("start"), F.lit(True)))
        .withColumn("cause", cause)
        .withColumn("time", years_between("start", F.when(F.col("cause") == "treated", F.col("treated")).otherwise(F.col("end"))))
    )
    return competing_incidence(exits, ["upgrade", "treated"])


def upgrade_risk_model(c: Cohort, tte: DataFrame) -> DataFrame:
    """Which traits at diagnosis and first biopsy predict an upgrade, as hazard ratios.

    Subjects lacking one of the traits are left out."""
    first = c.first_biopsy.select(
        S.KEY, "first_cores", F.when(F.col("density_band") == "high", 1).when(F.col("density_band") == "low", 0).alias("high_density")
    )
    traits = (
        tte.join(c.subjects.select(S.KEY, "age_dx"), S.KEY, "left").join(first, S.KEY, "left")
        .join(c.family_flags.select(S.KEY, "has_first_degree"), S.KEY, "left")
        .withColumn("first_degree", F.when(F.col("has_first_degree"), 1).otherwise(0))
    )
    return proportional_hazards(traits, ["age_dx", "high_density", "first_cores", "first_degree"])


def _graded_dates(trimmed: DataFrame) -> DataFrame:
    return trimmed.where(F.col("biopsy_date").isNotNull() & F.col("grade").isNotNull())


def upgrade_intervals(c: Cohort) -> DataFrame:
    """Per G1 subject, the years from entry between which the upgrade happened: after the last clear
    biopsy and not after the first that shows it (null if none does). An upgrade at entry leaves the subject out."""
    seen = _graded_dates(c.g1_trimmed).select(S.KEY, "biopsy_date", "grade")
    upgrade = F.min(F.when(F.col("grade") != 1, F.col("biopsy_date"))).over(Window.partitionBy(S.KEY))
    per = seen.withColumn("_right", upgrade).groupBy(S.KEY, "_right").agg(
        F.min("biopsy_date").alias("_start"),
        F.max(F.when(F.coalesce(F.col("biopsy_date") < F.col("_right"), F.lit(True)), F.col("biopsy_date"))).alias("_left"),
    )
    return per.where("_left IS NOT NULL").select(
        S.KEY, years_between("_start", "_left").alias("left"), years_between("_start", "_right").alias("right")
    )


def upgrade_interval_survival(c: Cohort) -> DataFrame:
    """Upgrade-free survival when an upgrade is only known to lie between two biopsies."""
    return interval_survival(upgrade_intervals(c))


def grade_stays(c: Cohort) -> DataFrame:
    """How long each graded subject stayed in each grade, in years from the first graded biopsy.

    A subject keeps a grade until a biopsy shows another. Of several biopsies on one day the highest
    grade counts. Follow-up ends at the last biopsy or contact."""
    by_subject = Window.partitionBy(S.KEY)
    in_order = by_subject.orderBy("biopsy_date")
    dates = _graded_dates(c.trimmed).groupBy(S.KEY, "biopsy_date").agg(F.max("grade").alias("grade"))
    spanned = dates.withColumns({
        "_start": F.min("biopsy_date").over(by_subject), "_last": F.max("biopsy_date").over(by_subject),
        "_before": F.lag("grade").over(in_order),
    }).where("_before IS NULL OR _before <> grade")
    following = spanned.withColumns({"next": F.lead("grade").over(in_order), "_until": F.lead("biopsy_date").over(in_order)})
    until = F.coalesce("_until", F.greatest("_last", "last_fu"))
    return following.join(c.subjects.select(S.KEY, "last_fu"), S.KEY, "left").select(
        S.KEY, "grade", years_between("_start", "biopsy_date").alias("entered"), years_between("_start", until).alias("left"), "next"
    )


def grade_occupancy(c: Cohort) -> DataFrame:
    """Share of subjects in each biopsy grade over time since the first graded biopsy."""
    return state_occupancy(grade_stays(c), "grade")
