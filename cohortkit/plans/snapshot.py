"""Jobs that start from the nested cohort snapshot instead of the raw sheet.

Each subject's history is already in its row, so these run as per-row array functions
with no shuffle; reading one cohort label reads only that partition of the snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import years_between
from cohortkit.plans import study as S


def time_to_event_from_snapshot(nested: DataFrame) -> DataFrame:
    """Per subject of a nested cohort: start at the first graded biopsy, event at the first
    biopsy graded other than 1, else censored at last contact; calendar years between.

    Leading ungraded biopsies do not matter here: only graded biopsies are used."""
    graded = F.filter("biopsies", lambda b: b["grade"].isNotNull())
    start = F.array_min(F.transform(graded, lambda b: b["biopsy_date"]))
    upgrade = F.array_min(F.transform(F.filter(graded, lambda b: b["grade"] != 1), lambda b: b["biopsy_date"]))
    staged = nested.select(S.KEY, start.alias("start"), upgrade.alias("_upgrade"), "last_fu")
    return staged.select(
        S.KEY,
        "start",
        F.coalesce("_upgrade", F.when(F.col("_upgrade").isNull(), F.col("last_fu"))).alias("end"),
        F.when(F.col("_upgrade").isNotNull(), 1).otherwise(0).cast("int").alias("event"),
    ).withColumn("time", years_between("start", "end"))
