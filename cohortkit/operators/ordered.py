"""Operators whose result depends on row order: fill-down, record numbers, event sequences.

A plain ``Window.orderBy`` over a whole table, or over one key that holds a large share of
the rows, runs in a single task. The operators here keep every window partition bounded:

* ``fill_down`` and ``with_row_number`` cut the order into chunks of ``chunk_rows``
  consecutive positions, work inside each chunk with a partitioned window, and carry the
  result across chunks through a small per-chunk table (one row per chunk).
* ``filled_in_runs`` fills down without a shuffle where a table is stored in order, and leaves the rest null.
* ``sequence_events`` numbers events within a key, by one window when no key is hot. Keys with
  more than ``hot_rows`` rows (for example one subject exported many times) are numbered in
  buckets of (date, position chunk) plus per-bucket offsets, so no task holds more than one
  bucket of one key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1 << 15
DEFAULT_HOT_ROWS = 1 << 16
# Sorts after every real day number, so null dates come last.
_NULL_DATE_DAYS = 2**31 - 1


def _chunk(order: str, chunk_rows: int) -> Column:
    return F.floor(F.col(order) / F.lit(chunk_rows))


def _dealt(df: DataFrame, tasks: int | None, keys: Sequence[str]) -> DataFrame:
    """Rows dealt by ``keys`` to ``tasks`` tasks, or to as many as Spark chooses.

    Spark merges partitions by their compressed size. Sorted rows of a sheet can take 20 times that
    in memory, so a large table is better dealt to a number of tasks that grows with its rows."""
    return df if tasks is None else df.repartition(tasks, *keys)


def fill_down(
    df: DataFrame,
    col: str,
    order: str,
    within: Sequence[str] = (),
    out: str | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Carry the last non-null value of ``col`` down through rows ordered by ``order``.

    ``within`` restarts the fill in each group (for example each file). Rows before the
    first non-null value of their group stay null. ``order`` must be a unique whole-number
    position; chunks are ``order div chunk_rows``. ``tasks`` is how many tasks sort the rows
    (see ``_dealt``).
    """
    out = out or col
    keys = list(within) + ["_fd_chunk"]
    staged = df.withColumn("_fd_chunk", _chunk(order, chunk_rows))
    local = F.last(col, ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    )
    per_chunk = staged.groupBy(*keys).agg(
        F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order))).alias("_fd_last")
    )
    carry = per_chunk.select(
        *keys,
        F.last("_fd_last", ignorenulls=True)
        .over(Window.partitionBy(*within).orderBy("_fd_chunk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_fd_carry"),
    )
    filled = _dealt(staged, tasks, keys).withColumn("_fd_local", local).join(carry, keys, "left")
    return filled.withColumn(out, F.coalesce("_fd_local", "_fd_carry")).drop("_fd_chunk", "_fd_local", "_fd_carry")


def _fill_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Values carried down runs of consecutive positions; a run goes on into the next batch."""
    group, last, carried = None, None, None
    for value, order, within in batches:
        if not len(order):
            yield value
            continue
        position, rows = order.to_numpy(), np.arange(len(order))
        follows = np.zeros(len(order), bool)
        same = pc.fill_null(pc.equal(within[1:], within[:-1]), False).to_numpy(zero_copy_only=False)
        follows[1:] = same & (position[1:] == position[:-1] + 1)
        goes_on = last is not None and position[0] == last + 1 and within[0].as_py() == group
        start = np.maximum.accumulate(np.where(follows, 0, rows))
        known = np.maximum.accumulate(np.where(value.is_valid().to_numpy(zero_copy_only=False), rows, -1))
        filled = value.take(pa.array(known, pa.int64(), mask=known < start))
        if goes_on and carried is not None:
            filled = pc.if_else(pa.array((start == 0) & (known < 0)), pa.scalar(carried, value.type), filled)
        group, last, carried = within[-1].as_py(), position[-1], filled[-1].as_py()
        yield filled


def filled_in_runs(value: Column, order: str, within: str) -> Column:
    """The last non-null whole number ``value`` at or before each row, if all rows since then are stored one after another.

    Null where a row of the same ``within`` that lies between may be stored elsewhere: such rows need
    ``fill_down``. As ``order`` is a unique whole-number position, no other row can lie between consecutive ones.
    """
    # What a row gets depends on the rows read before it, so no filter may move ahead of this.
    fill = F.arrow_udf(_fill_batches, "bigint").asNondeterministic()
    return fill(value, F.col(order), F.col(within))


def with_row_number(
    df: DataFrame, order: str, out: str = "rec", chunk_rows: int = DEFAULT_CHUNK_ROWS, tasks: int | None = None
) -> DataFrame:
    """Dense record number 1, 2, 3, ... over the whole table by a unique position ``order``.

    ``tasks`` is how many tasks sort the rows (see ``_dealt``)."""
    staged = df.withColumn("_rn_chunk", _chunk(order, chunk_rows))
    counts = staged.groupBy("_rn_chunk").agg(F.count(F.lit(1)).alias("_rn_n"))
    # One row per chunk: at most (table rows / chunk_rows) rows, so this window is small.
    offsets = counts.select(
        "_rn_chunk",
        F.coalesce(
            F.sum("_rn_n").over(Window.orderBy("_rn_chunk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_rn_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_rn_chunk").orderBy(order))
    return (
        _dealt(staged, tasks, ["_rn_chunk"]).withColumn("_rn_local", local)
        .join(offsets, "_rn_chunk", "left")
        .withColumn(out, (F.col("_rn_offset") + F.col("_rn_local")).cast("bigint"))
        .drop("_rn_chunk", "_rn_local", "_rn_offset")
    )


def hot_keys(df: DataFrame, key: str, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Keys with more than ``hot_rows`` rows. There are at most (rows / hot_rows) of them."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows).select(key)


def split_hot(df: DataFrame, key: str, hot_rows: int = DEFAULT_HOT_ROWS) -> tuple[DataFrame, DataFrame]:
    """Split rows into (rows of ordinary keys, rows of hot keys)."""
    hot = hot_keys(df, key, hot_rows)
    return df.join(hot, key, "left_anti"), df.join(hot, key, "left_semi")


def sequence_events(
    df: DataFrame,
    key: str,
    date: str,
    tiebreak: str = "row_no",
    seq: str = "seq",
    previous: Sequence[str] = (),
    prefix: str = "prev_",
    hot_rows: int | None = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Number each key's events from 1 by ``date`` ascending (nulls last), ties by ``tiebreak``.

    ``previous`` names columns whose value on the key's previous event is added as
    ``prefix + name`` (null on the first event). ``tiebreak`` must be unique.
    ``hot_rows=None`` states that no key is hot: ``df`` is then derived once.
    """
    w = Window.partitionBy(key).orderBy(F.col(date).asc_nulls_last(), F.col(tiebreak).asc())

    def in_one_window(rows: DataFrame) -> DataFrame:
        before = {prefix + c: F.lag(c).over(w) for c in previous}
        return rows.withColumns({seq: F.row_number().over(w).cast("int"), **before})

    if hot_rows is None:
        return in_one_window(df)
    normal, hot = split_hot(df, key, hot_rows)
    normal_out = in_one_window(normal)

    day = F.coalesce(F.unix_date(F.col(date).cast("date")), F.lit(_NULL_DATE_DAYS))
    buckets = [key, "_se_day", "_se_chunk"]
    staged = hot.withColumn("_se_day", day).withColumn("_se_chunk", _chunk(tiebreak, chunk_rows))
    counts = staged.groupBy(*buckets).agg(F.count(F.lit(1)).alias("_se_n"))
    offsets = counts.select(
        *buckets,
        F.coalesce(
            F.sum("_se_n").over(
                Window.partitionBy(key).orderBy("_se_day", "_se_chunk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_se_offset"),
    )
    local = F.row_number().over(Window.partitionBy(*buckets).orderBy(tiebreak))
    hot_out = (
        staged.join(offsets, buckets, "left")
        .withColumn(seq, (F.col("_se_offset") + local).cast("int"))
        .drop("_se_day", "_se_chunk", "_se_offset")
    )
    if previous:
        prior = hot_out.select(
            key, (F.col(seq) + 1).alias(seq), *[F.col(c).alias(prefix + c) for c in previous]
        )
        hot_out = hot_out.join(prior, [key, seq], "left")
    return normal_out.unionByName(hot_out)
