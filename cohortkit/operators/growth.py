"""Straight-line growth of many subjects with few values each: a linear mixed model.

Six sums per subject say all that its values tell the model. Spark keeps them and, per step, adds up
their part of the likelihood for several covariances at once, so a step is one small job and the
driver holds a handful of numbers. The common line and the noise follow from the covariance
directly (Bates et al. 2015), which leaves three parameters to search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import checkpointed

SUMS = ("n", "t", "tt", "y", "ty", "yy")
MAX_STEPS = 60


def _spread(root: np.ndarray) -> np.ndarray:
    """The covariance of level and slope, relative to the noise, from its lower triangular root."""
    lower = np.array([[root[0], 0.0], [root[1], root[2]]])
    return lower @ lower.T


def _parts(values: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """The subjects' sums for one covariance: log determinant, X'V⁻¹X (3), X'V⁻¹y (2) and y'V⁻¹y."""
    n, t, tt, y, ty, yy = values
    (g, h), (_, k) = spread
    p, q, r, s = 1 + n * g + t * h, n * h + t * k, t * g + tt * h, 1 + t * h + tt * k
    det = p * s - q * r
    u, v = (s * y - q * ty) / det, (p * ty - r * y) / det
    moved = y * (g * u + h * v) + ty * (h * u + k * v)
    return np.array([np.log(det).sum(), ((s * n - q * t) / det).sum(), ((s * t - q * tt) / det).sum(), ((p * tt - r * t) / det).sum(),
                     u.sum(), v.sum(), (yy - moved).sum()])


def _solved(parts: np.ndarray, values: float) -> tuple[float, np.ndarray]:
    """Twice the negative log likelihood (but for a constant), and level and slope of the common line."""
    det, a, b, c, u, v, yy = parts
    line = np.linalg.lstsq(np.array([[a, b], [b, c]]), np.array([u, v]), rcond=None)[0]
    return det + values * np.log(max(yy - line @ [u, v], 1e-300) / values), line


def _fit(sums: DataFrame, values: int) -> tuple[np.ndarray, np.ndarray]:
    """The common line and the relative covariance that maximise the likelihood."""

    def deviances(roots: list[np.ndarray]) -> list[tuple[float, np.ndarray]]:
        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(roots), 7))
            for batch in batches:
                columns = np.array([batch.column(c).to_numpy() for c in SUMS], float)
                total += [_parts(columns, _spread(root)) for root in roots]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(roots))), *map(pa.array, total.T)], ["at", *"abcdefg"])

        rows = sums.mapInArrow(added, "at long, " + ", ".join(f"{c} double" for c in "abcdefg"))
        found = rows.groupBy("at").agg(*[F.sum(c) for c in "abcdefg"]).orderBy("at").collect()
        return [_solved(np.array(row[1:]), values) for row in found]

    root, step = np.array([1.0, 0.0, 0.5]), 1e-3
    units = np.eye(3) * step
    pairs = [(0, 1), (0, 2), (1, 2)]
    for _ in range(MAX_STEPS):
        around = [root, *(root + e for e in units), *(root - e for e in units), *(root + units[i] + units[j] for i, j in pairs)]
        value = [d for d, _ in deviances(around)]
        gradient = np.array([value[1 + i] - value[4 + i] for i in range(3)]) / (2 * step)
        curve = np.diag([(value[1 + i] - 2 * value[0] + value[4 + i]) / step**2 for i in range(3)])
        for (i, j), both in zip(pairs, value[7:]):
            curve[i, j] = curve[j, i] = (both - value[1 + i] - value[1 + j] + value[0]) / step**2
        # Downhill along every axis of the curve, also where the likelihood bends the wrong way.
        bend, axes = np.linalg.eigh(curve)
        change = -axes @ ((axes.T @ gradient) / np.maximum(np.abs(bend), 1e-6 * max(np.abs(bend).max(), 1e-9)))
        change *= min(1.0, 4 * (1 + np.linalg.norm(root)) / max(np.linalg.norm(change), 1e-12))
        tried = [root + change / 4**k for k in range(8)]
        reached = [d for d, _ in deviances(tried)]
        best = int(np.argmin(reached))
        if reached[best] >= value[0] - 1e-9 * (1 + abs(value[0])):
            break
        root = tried[best]
    return deviances([root])[0][1], _spread(root)


def growth_lines(df: DataFrame, key: str, t: str = "t", y: str = "y") -> DataFrame:
    """``n_values``, ``mean_slope`` and ``slope`` of each ``key`` in a model of all: ``y = (m + u) + (k + v) t + noise``.

    ``m`` and ``k`` are common, ``u`` and ``v`` normal with any covariance; parameters maximise the
    likelihood. ``slope`` is ``k`` plus the ``v`` that a key's values make likely, so few values stay close to
    ``k`` and none give ``k`` itself. Rows with a null ``t`` or ``y`` hold no value. Without two
    different ``t`` anywhere, slopes are null.
    """
    known = F.col(t).isNotNull() & F.col(y).isNotNull()
    a, b = (F.when(known, F.col(c).cast("double")) for c in (t, y))
    total = [F.count(F.when(known, 1)), F.sum(a), F.sum(a * a), F.sum(b), F.sum(a * b), F.sum(b * b)]
    sums = checkpointed(df.groupBy(key).agg(*[F.coalesce(s, F.lit(0)).cast("double").alias(n) for n, s in zip(SUMS, total)]))
    valued = sums.where("n > 0")
    values, spread_out = valued.agg(F.coalesce(F.sum("n"), F.lit(0.0)), F.max(F.col("tt") - F.col("t") * F.col("t") / F.col("n")) > 1e-12).first()
    n_values = F.col("n").cast("int").alias("n_values")
    if not values or not spread_out:
        return sums.select(key, n_values, F.lit(None).cast("double").alias("mean_slope"), F.lit(None).cast("double").alias("slope"))
    (m, k), ((g, h), (_, w)) = _fit(valued, int(values))
    col = {c: F.col(c) for c in SUMS}
    p, q = 1 + col["n"] * float(g) + col["t"] * float(h), col["n"] * float(h) + col["t"] * float(w)
    r, s = col["t"] * float(g) + col["tt"] * float(h), 1 + col["t"] * float(h) + col["tt"] * float(w)
    level, trend = col["y"] - col["n"] * float(m) - col["t"] * float(k), col["ty"] - col["t"] * float(m) - col["tt"] * float(k)
    own = (float(h) * (s * level - q * trend) + float(w) * (p * trend - r * level)) / (p * s - q * r)
    return sums.select(key, n_values, F.lit(float(k)).alias("mean_slope"), (float(k) + own).alias("slope"))
