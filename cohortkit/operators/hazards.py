"""Proportional-hazards regression whose risk sets Spark sums.

Rows are first counted per time, event and covariate values. Each Newton step then sums that table
per distinct time and runs once over the times; the driver holds only the coefficients and their
matrix. Tied events follow Efron (1977).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import checkpointed

MAX_STEPS = 40


def _sum(columns: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def _step(counts: DataFrame, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood at ``beta``, its gradient and the observed information."""
    size = len(beta)
    x = [F.col(f"x{i}") for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    score = _sum([F.lit(float(b)) * c for b, c in zip(beta, x)])
    weight = F.col("n") * F.exp(score)
    moments = {"0": weight} | {f"1_{i}": weight * x[i] for i in range(size)} | {f"2_{i}_{j}": weight * x[i] * x[j] for i, j in pairs}
    died = F.col("event") == 1
    per_time = counts.groupBy("time").agg(
        F.sum(F.when(died, F.col("n")).otherwise(0)).alias("d"),
        F.sum(F.when(died, F.col("n") * score).otherwise(0.0)).alias("score"),
        *[F.sum(F.when(died, F.col("n") * x[i]).otherwise(0.0)).alias(f"x{i}") for i in range(size)],
        *[F.sum(m).alias(f"s{k}") for k, m in moments.items()],
        *[F.sum(F.when(died, m).otherwise(0.0)).alias(f"d{k}") for k, m in moments.items()],
    )
    # One row per distinct time, at most one per day of follow-up.
    still = Window.orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, 0)
    risk = per_time.withColumns({f"s{k}": F.sum(f"s{k}").over(still) for k in moments}).where("d > 0")
    # Of d tied events the l-th counts l / d of the tied rows as gone. Sums of 1/z, w/z, 1/z2, w/z2 and w2/z2 serve all terms.
    zero = F.struct(*[F.lit(0.0).alias(c) for c in ("log", "a", "b", "c", "e", "f")])

    def tied(sums, l):
        w = l / F.col("d")
        z = F.col("s0") - w * F.col("d0")
        return F.struct(
            (sums["log"] + F.ln(z)).alias("log"), (sums["a"] + 1 / z).alias("a"), (sums["b"] + w / z).alias("b"),
            (sums["c"] + 1 / z / z).alias("c"), (sums["e"] + w / z / z).alias("e"), (sums["f"] + w * w / z / z).alias("f"),
        )

    terms = risk.repartition("time").withColumn("_t", F.aggregate(F.sequence(F.lit(0).cast("long"), F.col("d") - 1), zero, tied))
    t = {c: F.col(f"_t.{c}") for c in "abcef"}

    def information(i: int, j: int) -> Column:
        si, sj, di, dj = (F.col(f"{side}1_{k}") for side in "sd" for k in (i, j))
        return F.col(f"s2_{i}_{j}") * t["a"] - F.col(f"d2_{i}_{j}") * t["b"] - si * sj * t["c"] + (si * dj + di * sj) * t["e"] - di * dj * t["f"]

    row = terms.agg(
        F.sum(F.col("score") - F.col("_t.log")),
        *[F.sum(F.col(f"x{i}") - F.col(f"s1_{i}") * t["a"] + F.col(f"d1_{i}") * t["b"]) for i in range(size)],
        *[F.sum(information(i, j)) for i, j in pairs],
    ).first()
    matrix = np.zeros((size, size))
    for (i, j), value in zip(pairs, row[1 + size :]):
        matrix[i, j] = matrix[j, i] = value
    return row[0], np.array(row[1 : 1 + size]), matrix


def _maximum(counts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray] | None:
    """The coefficients and their covariance, or None without a unique finite maximum."""
    beta = np.zeros(size)
    value, gradient, matrix = _step(counts, beta)
    for _ in range(MAX_STEPS):
        if not np.isfinite(matrix).all() or np.linalg.cond(matrix) > 1e12:
            return None
        change = np.linalg.solve(matrix, gradient)
        if np.abs(change).max() < 1e-9:
            return beta + change, np.linalg.inv(matrix)
        for _ in range(30):
            tried = _step(counts, beta + change)
            if np.isfinite(tried[0]) and tried[0] >= value - 1e-9 * abs(value):
                break
            change = change / 2
        beta, (value, gradient, matrix) = beta + change, tried
    return None


def proportional_hazards(
    df: DataFrame, terms: Sequence[str], time: str = "time", event: str = "event", z: float = 1.959964
) -> DataFrame:
    """One row per term of a proportional-hazards model with Efron's treatment of tied events.

    Rows with a null time or term are left out; a row is at risk at t while its time is t or later.
    ``coef`` is the log hazard ratio per unit. Estimates are null without a unique finite maximum:
    too few events, terms that depend on each other, or a term that separates the events.
    """
    used = df.where(F.col(time).isNotNull()).dropna(subset=list(terms)).select(
        F.col(time).cast("double").alias("time"), F.when(F.col(event) == 1, 1).otherwise(0).alias("event"),
        *[F.col(t).cast("double").alias(f"x{i}") for i, t in enumerate(terms)],
    )
    counts = checkpointed(used.groupBy(*used.columns).agg(F.count("*").alias("n")))
    weighted = [F.sum(F.col("n") * F.col(f"x{i}")) for i in range(len(terms))] + [F.sum(F.col("n") * F.col(f"x{i}") ** 2) for i in range(len(terms))]
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.col("n") * F.col("event")), F.lit(0)), *weighted).first()
    n, events = totals[0], totals[1]
    found = None
    if events:
        mean = np.array(totals[2 : 2 + len(terms)]) / n
        spread = np.sqrt(np.maximum(np.array(totals[2 + len(terms) :]) / n - mean**2, 0))
        if (spread > 1e-9 * (1 + np.abs(mean))).all():
            # Centred and scaled, so that steps are of like size in all terms.
            scaled = checkpointed(counts.withColumns({f"x{i}": (F.col(f"x{i}") - float(mean[i])) / float(spread[i]) for i in range(len(terms))}))
            found = _maximum(scaled, len(terms))
    rows = []
    for i, term in enumerate(terms):
        estimates = [None] * 6
        if found:
            coef, error = float(found[0][i] / spread[i]), float(math.sqrt(found[1][i, i]) / spread[i])
            estimates = [coef, error, math.exp(coef), math.exp(coef - z * error), math.exp(coef + z * error), math.erfc(abs(coef / error) / math.sqrt(2))]
        rows.append((term, *estimates, int(n), int(events)))
    return df.sparkSession.createDataFrame(
        rows, "term string, coef double, std_err double, hazard_ratio double, lower double, upper double, p_value double, n_subjects bigint, n_events bigint"
    )
