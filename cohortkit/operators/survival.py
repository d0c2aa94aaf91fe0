"""Kaplan-Meier survival estimates as aggregates over distinct event times.

Rows are first reduced to one row per (group, time) with event and censor counts; the
running products and sums then run over that table, whose size is the number of distinct
times (bounded by the day resolution of the dates behind the times), not the subject count.
Greenwood (1926) gives the variance of log survival.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


TIE = 1e-9


def kaplan_meier(
    df: DataFrame,
    time: str = "time",
    event: str = "event",
    by: Sequence[str] = (),
    z: float = 1.959964,
) -> DataFrame:
    """Product-limit curve per distinct time with Greenwood limits and cumulative hazard.

    ``n_risk`` counts rows with time >= t (rows censored at t are still at risk). Limits are
    ``S * exp(+-z * se)`` on the log scale, the upper one capped at 1; the default ``z`` is the
    two-sided 95% normal quantile rounded to six places, as survival tables print it.
    ``std_err``, ``lower`` and ``upper`` are null once survival is 0. Rows with a null time are left out.
    """
    by = list(by)
    per_time = (
        df.where(F.col(time).isNotNull())
        .groupBy(*by, F.col(time).cast("double").alias("time"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.when(F.col(event) == 1, 1).otherwise(0)).cast("bigint").alias("n_event"),
        )
    )
    after = Window.partitionBy(*by).orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, 0)
    upto = Window.partitionBy(*by).orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    curve = (
        per_time.withColumn("n_risk", F.sum("_n").over(after).cast("bigint"))
        .withColumn("n_censor", (F.col("_n") - F.col("n_event")).cast("bigint"))
        .withColumn("survival", F.product(F.lit(1.0) - F.col("n_event") / F.col("n_risk")).over(upto))
        .withColumn(
            "_gw",
            F.sum(F.try_divide(F.col("n_event").cast("double"), F.col("n_risk").cast("double") * (F.col("n_risk") - F.col("n_event")))).over(upto),
        )
        .withColumn("cum_hazard", F.sum(F.col("n_event") / F.col("n_risk")).over(upto))
    )
    alive = F.col("survival") > 0
    se = F.when(alive, F.sqrt("_gw"))
    return curve.select(
        *by,
        "time",
        "n_risk",
        "n_event",
        "n_censor",
        "survival",
        se.alias("std_err"),
        F.when(alive, F.col("survival") * F.exp(-z * se)).alias("lower"),
        F.when(alive, F.least(F.lit(1.0), F.col("survival") * F.exp(z * se))).alias("upper"),
        "cum_hazard",
    )


def risk_table(df: DataFrame, time: str = "time", event: str = "event") -> DataFrame:
    """At each whole number t from 0 to floor(max time): rows still at risk (time >= t) and
    events before t. Counts are taken per whole-year bucket, so only a small table is scanned
    by the running sums."""
    base = df.where(F.col(time).isNotNull()).select(F.floor(F.col(time)).cast("int").alias("t"), F.col(event))
    buckets = base.groupBy("t").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.when(F.col(event) == 1, 1).otherwise(0)).alias("_e")
    )
    grid = (
        base.agg(F.max("t").alias("_top"))
        .where(F.col("_top") >= 0)
        .select(F.explode(F.sequence(F.lit(0), F.col("_top"))).alias("t"))
        .select("t", F.lit(0).cast("bigint").alias("_n"), F.lit(0).cast("bigint").alias("_e"))
    )
    merged = buckets.unionByName(grid).groupBy("t").agg(F.sum("_n").alias("_n"), F.sum("_e").alias("_e"))
    w_after = Window.orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    w_before = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    # Buckets below 0 only feed the running sums; the grid supplies every t from 0 to the top.
    return merged.select(
        "t",
        F.sum("_n").over(w_after).cast("bigint").alias("n_risk"),
        F.coalesce(F.sum("_e").over(w_before), F.lit(0)).cast("bigint").alias("n_event_before"),
    ).where(F.col("t") >= 0)


def curve_points(curve: DataFrame) -> DataFrame:
    """Step segments of a curve: an origin (0, 1) then one segment per curve time."""
    origin = curve.sparkSession.range(1).select(
        F.lit(0.0).alias("t_from"),
        F.lit(1.0).alias("survival"),
        F.lit(1.0).alias("lower"),
        F.lit(1.0).alias("upper"),
        F.lit(False).alias("censored"),
        F.lit(0).alias("_o"),
    )
    steps = curve.select(
        F.col("time").alias("t_from"), "survival", "lower", "upper", (F.col("n_censor") > 0).alias("censored"), F.lit(1).alias("_o")
    )
    w = Window.orderBy("t_from", "_o")
    return origin.unionByName(steps).select(
        "t_from", F.lead("t_from").over(w).alias("t_to"), "survival", "lower", "upper", "censored"
    )


def median_time(curve: DataFrame) -> DataFrame:
    """Median survival time: the first time survival drops below 0.5; when it sits at exactly
    0.5 from t to the next time t2, the midpoint (t + t2) / 2. Null when never reached.

    Survival is a rounded product, so values within ``TIE`` of 0.5 count as exactly 0.5."""
    w = Window.orderBy("time")
    steps = curve.select("time", "survival", F.lead("time").over(w).alias("_next")).where(F.col("survival") <= 0.5 + TIE)
    first = steps.agg(F.min_by(F.struct("time", "survival", "_next"), F.col("time")).alias("_f"))
    return first.select(
        F.when(F.col("_f.survival") < 0.5 - TIE, F.col("_f.time"))
        .when(F.col("_f._next").isNotNull(), (F.col("_f.time") + F.col("_f._next")) / 2)
        .alias("median_time")
    )


def competing_incidence(df: DataFrame, causes: Sequence[str], time: str = "time", cause: str = "cause") -> DataFrame:
    """Cumulative incidence of competing first events per distinct time.

    ``cause`` holds one of ``causes`` or null for a censored row. Returns ``n_risk``, one count
    ``n_<cause>`` each, ``n_censor``, ``exit_free`` (the share without any event) and one
    ``cum_<cause>`` each; at every time these shares add up to 1."""
    per_time = df.where(F.col(time).isNotNull()).groupBy(F.col(time).cast("double").alias("time")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(cause).isNull()).alias("n_censor"),
        *[F.count_if(F.col(cause) == k).alias(f"n_{k}") for k in causes],
    )
    after = Window.orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, 0)
    upto = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    free = per_time.withColumn("n_risk", F.sum("_n").over(after)).withColumn(
        "exit_free", F.product(1.0 - (F.col("_n") - F.col("n_censor")) / F.col("n_risk")).over(upto)
    )
    before = free.withColumn("_before", F.lag("exit_free", 1, 1.0).over(Window.orderBy("time")))
    return before.select(
        "time", "n_risk", *[f"n_{k}" for k in causes], "n_censor", "exit_free",
        *[F.sum(F.col(f"n_{k}") / F.col("n_risk") * F.col("_before")).over(upto).alias(f"cum_{k}") for k in causes],
    )


def chi_squared_tail(x: float, df: int) -> float:
    """Probability that a chi-squared variable with ``df`` degrees of freedom exceeds ``x``."""
    if x <= 0:
        return 1.0
    half = x / 2
    start = math.erfc(math.sqrt(half)) if df % 2 else 0.0
    return start + sum(math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in np.arange(df % 2 / 2, df / 2))


def log_rank(df: DataFrame, group: str, time: str = "time", event: str = "event") -> DataFrame:
    """Observed and expected events per group, and the log-rank test that all groups share one curve.

    Spark reduces the rows to counts per group and distinct time. That table, whose size depends
    on the groups and the day resolution of times but not on the number of rows, is what the
    driver turns into the test. ``chisq`` and ``p_value`` are null if the groups with expected
    events cannot be compared."""
    counts = df.where(F.col(time).isNotNull()).groupBy(group, time).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(event) == 1).alias("d")
    ).toPandas()
    schema = f"{group} string, n_subjects bigint, observed bigint, expected double, chisq double, df int, p_value double"
    if counts.empty:
        return df.sparkSession.createDataFrame([], schema)
    groups, names = pd.factorize(counts[group], use_na_sentinel=False)
    at, times = pd.factorize(counts[time], sort=True)
    leaving = np.zeros((len(names), len(times)))
    leaving[groups, at] = counts["n"]
    events = np.bincount(at, weights=counts["d"])
    risk = leaving[:, ::-1].cumsum(axis=1)[:, ::-1][:, events > 0]
    total, d = risk.sum(axis=0), events[events > 0]
    share = risk / total
    expected = share @ d
    spread = np.where(total > 1, d * (total - d) / np.maximum(total - 1, 1), 0.0)
    covariance = np.diag(share @ spread) - (share * spread) @ share.T
    observed = np.bincount(groups, weights=counts["d"])
    used = np.flatnonzero(expected > 0)[:-1]
    chisq = p_value = None
    if len(used) and np.linalg.matrix_rank(inner := covariance[np.ix_(used, used)]) == len(used):
        excess = (observed - expected)[used]
        chisq = float(excess @ np.linalg.solve(inner, excess))
        p_value = float(chi_squared_tail(chisq, len(used)))
    rows = [
        (None if pd.isna(name) else name, int(n), int(o), float(e), chisq, len(used), p_value)
        for name, n, o, e in zip(names, leaving.sum(axis=1), observed, expected)
    ]
    return df.sparkSession.createDataFrame(rows, schema)
