"""Marker levels over time, and the merged event log of each subject.

Biopsies, readings and treatments share sheet rows, so each job turns a row into its events in
one pass and shuffles them once, by subject.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions import ratio, recode, years_between
from cohortkit.functions.dates import DAYS_PER_FIXED_YEAR
from cohortkit.operators.growth import growth_lines
from cohortkit.plans import study as S
from cohortkit.plans.cohort import Cohort, _any_not_null

#: Log slopes closer to 0 than this are rounding errors of a level marker.
FLAT = 1e-9


def biopsy_latest_reading(c: Cohort) -> DataFrame:
    """Each biopsy with the subject's latest known reading on or before its date.

    The reading stands in for a marker level that the biopsy lacks; ``marker_source`` says which
    of the two was used. Of several readings on one date, the first in the sheet counts."""
    reading = F.col("closest_date").isNotNull() & F.col("closest_psa").isNotNull()
    is_biopsy = F.col("_is_biopsy")
    rows = (
        c.block_rows.select(
            F.col("owner").alias(S.KEY), S.ORDER, *S.BIOPSY_FIELDS, *S.READING_FIELDS,
            F.explode(F.array(F.lit(False), F.lit(True))).alias("_is_biopsy"),
        )
        .where(F.when(is_biopsy, _any_not_null(S.BIOPSY_FIELDS)).otherwise(reading))
        .withColumn("_at", F.when(is_biopsy, F.col("biopsy_date")).otherwise(F.col("closest_date")))
    )
    so_far = Window.partitionBy(S.KEY).orderBy("_at", "_is_biopsy", F.col(S.ORDER).desc())
    latest = F.last(F.when(~is_biopsy, F.struct(*S.READING_FIELDS)), ignorenulls=True)
    found = rows.withColumn("_r", latest.over(so_far.rowsBetween(Window.unboundedPreceding, 0))).where(is_biopsy)
    marker = F.coalesce("biopsy_psa", "_r.closest_psa")
    return found.select(
        S.KEY,
        S.ORDER,
        "biopsy_date",
        F.col("_r.closest_date").alias("reading_date"),
        F.col("_r.closest_psa").alias("reading_psa"),
        F.datediff("biopsy_date", "_r.closest_date").alias("days_before"),
        marker.alias("marker"),
        F.when(F.col("biopsy_psa").isNotNull(), "biopsy").when(marker.isNotNull(), "reading").alias("marker_source"),
        ratio(marker, "biopsy_vol").alias("density"),
    )


def levels_before_treatment(c: Cohort) -> DataFrame:
    """The distinct dated marker levels of each subject's biopsies and readings, up to the first treatment."""
    first_treatment = c.treatment_rows.groupBy(S.KEY).agg(F.min("trt_date").alias("_treated"))
    return (
        c.block_rows.select(
            F.col("owner").alias(S.KEY),
            F.inline(F.array(
                F.struct(F.col("biopsy_date").alias("date"), F.col("biopsy_psa").alias("level")),
                F.struct(F.col("closest_date").alias("date"), F.col("closest_psa").alias("level")),
            )),
        )
        .where("date IS NOT NULL AND level > 0")
        .distinct()
        .join(first_treatment, S.KEY, "left")
        .where(F.coalesce(F.col("date") < F.col("_treated"), F.lit(True)))
        .drop("_treated")
    )


def marker_doubling_time(c: Cohort) -> DataFrame:
    """Growth of the marker before treatment: the least-squares slope of its natural log per year
    over all distinct dated levels of biopsies and readings, and the years in which it doubles."""
    levels = levels_before_treatment(c)
    per = levels.groupBy(S.KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        (F.regr_slope(F.ln("level"), F.unix_date("date")) * DAYS_PER_FIXED_YEAR).alias("_slope"),
    )
    slope = F.when(F.col("first_date") < F.col("last_date"), F.when(F.abs("_slope") < FLAT, 0.0).otherwise(F.col("_slope")))
    return (
        c.subjects.select(S.KEY)
        .join(per, S.KEY, "left")
        .select(S.KEY, F.coalesce("_n", F.lit(0)).cast("int").alias("n_values"), "first_date", "last_date", slope.alias("slope"))
        .withColumn("doubling_years", F.when(F.col("slope") != 0, F.lit(math.log(2)) / F.col("slope")))
    )


def marker_growth_model(subjects: DataFrame, levels: DataFrame) -> DataFrame:
    """Yearly growth of each subject's log marker, from a model of all subjects.

    ``levels`` has ``date`` and ``level`` per value; time counts from a subject's first. Subjects with
    few values are drawn towards the mean slope, and those without any get it."""
    started = F.min("date").over(Window.partitionBy(S.KEY))
    values = levels.select(S.KEY, (F.datediff("date", started) / DAYS_PER_FIXED_YEAR).alias("t"), F.ln("level").alias("y"))
    return growth_lines(subjects.select(S.KEY).join(values, S.KEY, "left"), S.KEY)


def _event(kind: str, date: str, **values: Column) -> Column:
    """An event of the log; columns that its kind lacks are null."""
    types = {"label": "string", "marker": "double", "biopsy_vol": "double", "grade": "int", "pos_cores": "int"}
    fields = [values.get(name, F.lit(None)).cast(t).alias(name) for name, t in types.items()]
    return F.struct(F.lit(kind).alias("kind"), F.col(date).alias("event_date"), *fields)


def subject_timeline(c: Cohort) -> DataFrame:
    """One log per subject of biopsies, readings, treatments and the last contact.

    Events that agree in everything are one, so a block exported twice adds only what is new.
    ``years`` counts calendar years from the subject's first dated biopsy."""
    biopsy = _event(
        "biopsy", "biopsy_date", label=recode("biopsy_origin", S.ORIGIN_RULES, mode="first"), marker=F.col("biopsy_psa"),
        biopsy_vol=F.col("biopsy_vol"), grade=F.col("grade"), pos_cores=F.col("pos_cores"),
    )
    reading = _event("reading", "closest_date", marker=F.col("closest_psa"))
    treatment = _event("treatment", "trt_date", label=recode("trt_mod", S.TREATMENT_RULES, mode="all"))
    listed = F.array(
        F.when(_any_not_null(S.BIOPSY_FIELDS), biopsy),
        F.when(_any_not_null(S.READING_FIELDS), reading),
        F.when(_any_not_null(S.TREATMENT_FIELDS), treatment),
    )
    events = c.block_rows.select(F.col("owner").alias(S.KEY), F.explode(listed).alias("_e"))
    contact = _event("last_contact", "last_fu", label=F.col("last_fu_origin"))
    contacts = c.subjects.where(F.col("last_fu").isNotNull()).select(S.KEY, contact.alias("_e"))
    log = events.where(F.col("_e").isNotNull()).unionByName(contacts).select(S.KEY, "_e.*")
    first = F.min(F.when(F.col("kind") == "biopsy", F.col("event_date"))).over(Window.partitionBy(S.KEY))
    dated = log.withColumn("_first", first).distinct()
    return dated.withColumn("years", years_between("_first", "event_date")).drop("_first")
