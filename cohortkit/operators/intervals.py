"""Survival when events are only known to lie between two times.

The nonparametric maximum-likelihood distribution (Turnbull 1976) can only put probability on spans
from some left limit to the next right limit. Spark counts equal intervals once and then, per step,
sums what they say about each span; the driver holds one probability per span. Few spans hold any
in the end, so each step is a constrained Newton step (Wang 2008) over those that do and those that
would gain most. It takes a few dozen steps however many spans and subjects there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import checkpointed

MAX_STEPS = 500


def possible_spans(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where probability can lie: each left limit whose next limit is a right one, and that one.

    Intervals exclude their left and include their right limit, so of equal limits the right ones come first.
    """
    limits = np.concatenate([right, left])
    is_left = np.concatenate([np.zeros(len(right), bool), np.ones(len(left), bool)])
    order = np.lexsort([is_left, limits])
    limits, is_left = limits[order], is_left[order]
    at = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    return limits[at], limits[at + 1]


def _least_squares(gram: np.ndarray, aim: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The ``x`` without negative values for which ``x gram x / 2 - aim x`` is least, from a first guess.

    Active sets after Lawson and Hanson."""
    gram = gram + np.diag(1e-12 * np.diag(gram))
    free = x > 0
    for _ in range(10 * len(aim)):
        while free.any():
            to = np.zeros(len(aim))
            to[free] = np.linalg.solve(gram[np.ix_(free, free)], aim[free])
            below = free & (to <= 0)
            if not below.any():
                x = to
                break
            part = (x[below] / np.maximum(x[below] - to[below], 1e-300)).min()
            x = x + part * (to - x)
            free &= x > 1e-15
            x[~free] = 0
        slope = np.where(free, -np.inf, aim - gram @ x)
        if slope.max() <= 1e-10 * np.abs(aim).max():
            break
        free[slope.argmax()] = True
    return x


class _Likelihood:
    """Sums over the intervals ``first``, ``last`` (spans) and ``n``, for given cumulative probabilities ``upto``."""

    def __init__(self, counts: DataFrame, spans: int):
        self.counts, self.spans = counts, spans

    def __call__(self, upto: np.ndarray) -> tuple[float, np.ndarray]:
        """Log likelihood, and for each span the sum of 1/P over the intervals that hold it."""
        size = self.spans + 1

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, log = np.zeros(size), 0.0
            for batch in batches:
                first, last, n = (batch.column(c).to_numpy() for c in ("first", "last", "n"))
                mass = np.maximum(upto[last + 1] - upto[first], 1e-300)
                log += float(n @ np.log(mass))
                total += np.bincount(first, n / mass, size) - np.bincount(last + 1, n / mass, size)
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(total[at], log))], ["at", "v"])

        sums = dict(self.counts.mapInArrow(summed, "at long, v double").groupBy("at").agg(F.sum("v")).collect())
        log, total = sums.pop(-1), np.zeros(size)
        total[list(sums)] = list(sums.values())
        return log, np.cumsum(total)[:-1]

    def curvature(self, upto: np.ndarray, held: np.ndarray) -> np.ndarray:
        """For each two spans of ``held``, the sum of 1/P^2 over the intervals that hold both."""
        size = len(held)

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size * size)
            for batch in batches:
                first, last, n = (batch.column(c).to_numpy() for c in ("first", "last", "n"))
                mass = np.maximum(upto[last + 1] - upto[first], 1e-150)
                ends = np.searchsorted(held, first, "left") * size + np.searchsorted(held, last, "right") - 1
                total += np.bincount(ends, n / mass**2, size * size)
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "v"])

        sums = dict(self.counts.mapInArrow(summed, "at long, v double").groupBy("at").agg(F.sum("v")).collect())
        total = np.zeros(size * size)
        total[list(sums)] = list(sums.values())
        # An interval from its first to its last held span counts for all pairs between the two.
        above = np.cumsum(np.cumsum(total.reshape(size, size), axis=0)[:, ::-1], axis=1)[:, ::-1]
        return np.triu(above) + np.triu(above, 1).T


def _fitted(likelihood: _Likelihood, subjects: int, tolerance: float) -> np.ndarray:
    """The probability of each span; at the maximum, no span could gain more than ``tolerance``."""
    # The fewest spans of which every interval holds one.
    held = [-1]
    for last, first in sorted(likelihood.counts.groupBy("last").agg(F.max("first")).collect()):
        if first > held[-1]:
            held.append(last)
    mass = np.zeros(likelihood.spans)
    mass[held[1:]] = 1 / len(held[1:])
    upto = np.concatenate([[0], np.cumsum(mass)])
    log, slope = likelihood(upto)
    for _ in range(MAX_STEPS):
        if slope.max() <= subjects * (1 + tolerance):
            break
        # Besides the spans in use, the one between each two of them that would gain most.
        bounds = np.unique(np.concatenate([[0], np.flatnonzero(mass > 0)]))
        best = [a + int(slope[a:b].argmax()) for a, b in zip(bounds, np.append(bounds[1:], likelihood.spans))]
        held = np.union1d(np.flatnonzero(mass > 0), [i for i in best if slope[i] > subjects])
        # The added 1 holds the sum of all probabilities at 1.
        aim = _least_squares(likelihood.curvature(upto, held) / subjects + 1, 2 * slope[held] / subjects + 1, mass[held])
        change = -mass
        change[held] += aim / aim.sum()
        part = 1.0
        while part > 1e-6:
            trial = np.maximum(mass + part * change, 0)
            along = np.concatenate([[0], np.cumsum(trial)])
            reached = likelihood(along)
            if reached[0] > log:
                break
            part /= 2
        else:
            break
        mass, upto, (log, slope) = trial, along, reached
    return mass / mass.sum()


def interval_survival(df: DataFrame, left: str = "left", right: str = "right", tolerance: float = 1e-3) -> DataFrame:
    """Survival of subjects whose event lies after ``left`` and not after ``right`` (null: no limit).

    One row per span that can hold probability: ``t_from``, ``t_to``, its ``mass`` and the
    ``survival`` after it. How ``mass`` is spread within a span is unknown. Rows need a ``left`` below ``right``.
    """
    schema = "t_from double, t_to double, mass double, survival double"
    ends = df.select(F.col(left).cast("double").alias("l"), F.coalesce(F.col(right).cast("double"), F.lit(float("inf"))).alias("r")).where("l < r")
    counts = checkpointed(ends.groupBy("l", "r").agg(F.count("*").alias("n")))
    # Distinct times: at most one per day of follow-up.
    limits = [np.array(sorted(row[0] for row in counts.select(c).distinct().collect()), float) for c in "lr"]
    if not len(limits[0]):
        return df.sparkSession.createDataFrame([], schema)
    begin, end = possible_spans(*limits)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.searchsorted(begin, batch.column("l").to_numpy(), "left")
            last = np.searchsorted(end, batch.column("r").to_numpy(), "right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(last), batch.column("n")], ["first", "last", "n"])

    at_spans = counts.mapInArrow(placed, "first long, last long, n long").groupBy("first", "last").agg(F.sum("n").alias("n"))
    at_spans = checkpointed(at_spans)
    mass = _fitted(_Likelihood(at_spans, len(begin)), at_spans.agg(F.sum("n")).first()[0], tolerance)
    left_over = np.clip(1 - np.cumsum(mass), 0, 1)
    rows = [(float(a), None if b == np.inf else float(b), float(m), float(s)) for a, b, m, s in zip(begin, end, mass, left_over)]
    return df.sparkSession.createDataFrame(rows, schema)
