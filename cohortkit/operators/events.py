"""Per-key event operators written as aggregates and equi-joins.

Aggregates combine partially before the shuffle, so a key with very many rows costs no more
than its share of the data; joins of event rows to one-row-per-key tables are equi-joins on
the key, which adaptive execution splits when one key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_event(
    events: DataFrame, key: str, date: str, cols: Sequence[str], tiebreak: str = "row_no", prefix: str = "first_"
) -> DataFrame:
    """The earliest dated event of each key (ties by smallest ``tiebreak``), one row per key.

    Returns ``key``, ``{prefix}date`` and ``{prefix}{col}`` for each of ``cols``; keys with no
    dated event are absent.
    """
    order = F.when(F.col(date).isNotNull(), F.struct(F.col(date), F.col(tiebreak)))
    picked = F.min_by(F.struct(*[F.col(c) for c in [date, *cols]]), order)
    return events.groupBy(key).agg(picked.alias("_first")).where(F.col("_first").isNotNull()).select(
        key, *[F.col(f"_first.{c}").alias(prefix + c) for c in [date, *cols]]
    )


def first_event_all_ties(events: DataFrame, key: str, date: str) -> DataFrame:
    """All events on each key's earliest non-null date, ties kept."""
    earliest = events.groupBy(key).agg(F.min(date).alias("_earliest")).where(F.col("_earliest").isNotNull())
    return events.join(earliest, (events[key] == earliest[key]) & (events[date] == earliest["_earliest"]), "left_semi")


def has_event(events: DataFrame, key: str, pred: Column, out: str) -> DataFrame:
    """``key``, ``out``: whether some event of the key satisfies ``pred`` (never null)."""
    return events.groupBy(key).agg(F.coalesce(F.bool_or(F.coalesce(pred, F.lit(False))), F.lit(False)).alias(out))


def event_counts(events: DataFrame, subjects: DataFrame, key: str, pred: Column | None = None, out: str = "n") -> DataFrame:
    """Events per key (optionally only those satisfying ``pred``), zero for keys without any."""
    counted = events.groupBy(key).agg(
        F.count(F.when(pred, F.lit(1)) if pred is not None else F.lit(1)).alias(out)
    )
    return subjects.select(key).join(counted, key, "left").select(key, F.coalesce(F.col(out), F.lit(0)).cast("int").alias(out))


def strict_min(col: Column | str, where: Column | None = None) -> Column:
    """Minimum of ``col`` over qualifying rows, null if any qualifying row is null or none qualify."""
    c = _col(col)
    if where is None:
        return F.when(F.count(F.lit(1)) == F.count(c), F.min(c))
    return F.when(F.count(F.when(where, F.lit(1))) == F.count(F.when(where, c)), F.min(F.when(where, c)))


def nth_value(seq: str, n: int, col: str) -> Column:
    """Aggregate: the value of ``col`` on the event numbered ``n`` (null when out of range)."""
    return F.max(F.when(F.col(seq) == n, F.col(col)))


def asof_before(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    anchor_date: str,
    event_date: str,
    out: str,
    strict: bool = True,
) -> DataFrame:
    """For each anchor row (one per key), the latest event date strictly before (or, with
    ``strict=False``, on or before) the anchor date; null when none."""
    ev = events.select(F.col(key).alias("_ak"), F.col(event_date).alias("_ad")).where(F.col("_ad").isNotNull())
    cond = F.col("_ad") < F.col(anchor_date) if strict else F.col("_ad") <= F.col(anchor_date)
    joined = anchors.join(ev, (anchors[key] == ev["_ak"]) & cond, "left")
    cols = anchors.columns
    return joined.groupBy(*cols).agg(F.max("_ad").alias(out))


def transition_kind(current: Column | str, previous: Column | str) -> Column:
    """Grade change label: ``rise`` (up by 1 or more), ``current_null``, ``previous_null``,
    else ``no_rise``, checked in that order."""
    cur, prev = _col(current), _col(previous)
    return (
        F.when(cur - prev >= 1, F.lit("rise"))
        .when(cur.isNull(), F.lit("current_null"))
        .when(prev.isNull(), F.lit("previous_null"))
        .otherwise(F.lit("no_rise"))
    )


def first_line(first: Column | str, second: Column | str, treated: Column | str, bridges: Sequence[tuple[str, str, str]], none_label: str) -> Column:
    """First-line label from the first two modalities: each bridge (a, b, label) maps a then b
    to label; untreated keys get ``none_label``; otherwise the first modality."""
    first, second, treated = _col(first), _col(second), _col(treated)
    out = None
    for a, b, label in bridges:
        cond = (first == F.lit(a)) & (second == F.lit(b))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    out = F.when(~treated, F.lit(none_label)) if out is None else out.when(~treated, F.lit(none_label))
    return out.otherwise(first)


def enrich(
    df: DataFrame,
    lookup: DataFrame,
    left_on: Column,
    right_on: str,
    cols: Sequence[str],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join lookup columns by a (normalised) key.

    The lookup is broadcast only after its row count is checked against
    ``max_broadcast_rows``; a larger lookup is joined by a shuffle instead.
    """
    small = lookup.select(F.col(right_on).alias("_lk"), *cols)
    if small.count() <= max_broadcast_rows:
        small = F.broadcast(small)
    return df.withColumn("_lk", left_on).join(small, "_lk", "left").drop("_lk")
