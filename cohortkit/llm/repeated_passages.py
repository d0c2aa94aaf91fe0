"""Passages that stand more than once in a corpus, found column by column.

Every stretch of ``length`` bytes that starts anywhere else, in the same document or another, is
marked. Such stretches can only be equal if they hold the same *anchor* at the same place: the
32-byte gram with the smallest hash within them. So only the surroundings of equal anchors are
compared, all of them lined up at the anchor:

1. Each text gives about one anchor per 85 bytes. Anchors that stand once are done with.
2. Surroundings that agree as a whole are repeated as a whole; one of each kind stays.
3. The others are sorted by inserting one byte of every text per round, from the last column to the
   first, as a Burrows-Wheeler transform of many texts is built. Each round updates the order
   of the texts and the length that neighbours have in common. Where it reaches ``length``,
   the passage is repeated.

Rounds work on one group of anchors at a time. A group of more than ``most`` different
surroundings is split by halving the range of starts: both halves have more bytes in common, which
become part of the key. In the end the key is the passage itself, so this stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import in_small_batches
from cohortkit.llm.components import whole_groups
from cohortkit.session import checkpointed

GRAM = 32
#: A byte that UTF-8 never uses; it surrounds every text and equals nothing, itself included.
PAD = 255
_BYTE = np.random.default_rng(31).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the ``GRAM`` bytes from each position on."""
    hashes, width = _BYTE[data], 1
    while width < GRAM:
        hashes = hashes[:-width] + np.uint64(pow(_STEP, width, 1 << 64)) * hashes[width:]
        width *= 2
    return _mixed(hashes)


def _sliding(op: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``op`` over each run of ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = op(values[:-reach], values[reach:])
        reach *= 2
    return op(values[: len(values) - width + reach], values[width - reach :]) if reach < width else values


def _laid_out(texts: pa.Array, pad: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts with ``pad`` bytes around each, and where each begins and ends."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    sizes = np.diff(offsets)
    starts = np.concatenate([[0], np.cumsum(sizes + pad)[:-1]]) + pad
    laid = np.full(int(sizes.sum()) + pad * (len(texts) + 1), PAD, np.uint8)
    if texts.buffers()[2] is not None:
        raw = np.frombuffer(texts.buffers()[2], np.uint8)
        for start, begin, size in zip(starts, offsets, sizes):
            laid[start : start + size] = raw[begin : begin + size]
    return laid, starts, starts + sizes


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    grams = length - GRAM + 1
    for batch in batches:
        if not batch.num_rows:
            continue
        data, starts, ends = _laid_out(batch.column("text"), length)
        hashes = _gram_hashes(data)
        order = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        change = np.zeros(len(data) - length + 2, np.int8)
        whole = ends - starts >= length
        change[starts[whole]] = 1
        change[ends[whole] - length + 1] = -1
        smallest = _sliding(np.minimum, order, grams)
        smallest[np.cumsum(change[:-1], dtype=np.int8) == 0] = 0
        edge = np.zeros(grams - 1, np.uint32)
        at = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, smallest, edge]), grams) == order)
        around = np.zeros(len(at), np.uint64)
        for block in [*range(GRAM - length, length - GRAM, GRAM), length - GRAM]:
            around = _mixed(around * np.uint64(_STEP) + hashes[at + block])
        row = np.searchsorted(starts, at, "right") - 1
        # Text that repeats itself has the same anchor and surroundings again and again: one row for all of them.
        anchor = hashes[at]
        same = (anchor[1:] == anchor[:-1]) & (around[1:] == around[:-1]) & (row[1:] == row[:-1]) & (np.diff(at) < length)
        first = np.flatnonzero(np.concatenate([[True], ~same])[: len(at)])
        last = np.append(first[1:], len(at))[: len(first)] - 1
        at, more, anchor, around, row = at[first], at[last] - at[first], anchor[first], around[first], row[first]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("node").take(pa.array(row)),
                pa.array((at - starts[row]).astype(np.int32)),
                pa.array(more.astype(np.int32)),
                pa.array(anchor.view(np.int64)),
                pa.array(around.view(np.int64)),
            ],
            ["node", "at", "more", "anchor", "around"],
        )


def _surroundings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes around each wanted anchor, from the first to the last passage that can hold it."""
    before = length - GRAM
    for batch in batches:
        for row in batch.to_pylist():
            text = b"\xff" * length + row["text"] + b"\xff" * length
            at = [w["at"] for w in row["wanted"]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([w["anchor"] for w in row["wanted"]], pa.int64()),
                    pa.array([row["node"]] * len(at), pa.int64()),
                    pa.array([a - before for a in at], pa.int32()),
                    pa.array([before] * len(at), pa.int32()),
                    pa.array([0] * len(at), pa.int32()),
                    pa.array([len(row["text"])] * len(at), pa.int32()),
                    pa.array([text[a - before + length : a + 2 * length] for a in at], pa.binary()),
                ],
                ["key", "node", "start", "spare", "skip", "size", "body"],
            )


def repeated_starts(rows: np.ndarray, length: int) -> np.ndarray:
    """Which ``length`` bytes from each column of each row on equal those of another row there.

    One column of all rows is inserted per round, from the last to the first. ``order`` sorts the
    rows by what follows, ``common`` is what a row there shares with the one before it.
    """
    n, width = rows.shape
    found = np.zeros((n, width - length + 1), bool)
    order, common = np.arange(n), np.zeros(n + 1, np.int32)
    columns = np.ascontiguousarray(rows.T)
    for column in range(width - 1, -1, -1):
        symbols = columns[column][order]
        by_symbol = np.argsort(symbols, kind="stable")
        sorted_symbols = symbols[by_symbol]
        alike = np.flatnonzero((sorted_symbols[1:] == sorted_symbols[:-1]) & (sorted_symbols[1:] != PAD))
        longer = np.zeros(n + 1, np.int32)
        if len(alike):
            between = np.column_stack([by_symbol[alike], by_symbol[alike + 1]]).ravel() + 1
            longer[alike + 1] = np.minimum.reduceat(common, between)[::2] + 1
        order, common = order[by_symbol], longer
        if column <= width - length:
            hit = common >= length
            found[order[hit[:n] | hit[1:]], column] = True
    return found


def _compared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for table, _ in whole_groups(batches, "key"):
        # Lined up at their anchors, so that a passage never meets itself under another anchor.
        bodies = [b"\xff" * skip + body for skip, body in zip(table["skip"].to_pylist(), table["body"].to_pylist())]
        width = max(map(len, bodies))
        rows = np.frombuffer(b"".join(body.ljust(width, b"\xff") for body in bodies), np.uint8).reshape(-1, width)
        edges = np.diff(np.pad(repeated_starts(rows, length).astype(np.int8), ((0, 0), (1, 1))), axis=1)
        (row, first), (_, past) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        start = (table["start"].to_numpy() - table["skip"].to_numpy())[row]
        yield pa.RecordBatch.from_arrays(
            [pa.array(table["node"].to_numpy()[row]), pa.array(start + first.astype(np.int32)), pa.array((start + past + length - 1).astype(np.int32))],
            ["node", "begin", "end"],
        )


_SPANS = "node long, begin int, end int"


def _spans_within(rows: DataFrame, length: int) -> DataFrame:
    """The repeated spans of ``rows``, each group by ``key`` compared as a whole."""
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(lambda batches: _compared(batches, length), _SPANS)


def _split_groups(rows: DataFrame, length: int, most: int) -> list[DataFrame]:
    """The repeated spans of ``rows``, whose groups are too large to compare: halved until they are not."""
    found = []
    while True:
        half = F.floor(F.col("spare") / 2).cast("int")
        halves = rows.select(
            "key", "node", "size", F.inline(F.array(
                F.struct("start", half.alias("spare"), "skip", F.substring("body", F.lit(1), half + length).alias("body")),
                F.struct((F.col("start") + half + 1).alias("start"), (F.col("spare") - half - 1).alias("spare"), (F.col("skip") + half + 1).alias("skip"),
                         F.expr(f"substring(body, cast(floor(spare / 2) as int) + 2, spare + {length})").alias("body")),
            )),
        ).where(f"least(start + spare + {length}, size) - greatest(start, 0) >= {length}")
        core = F.expr(f"substring(body, spare + 1, {length} - spare)")
        keyed = checkpointed(halves.withColumn("key", F.xxhash64("key", "spare", core)).withColumn("_whole", F.xxhash64("body")))
        kinds = checkpointed(keyed.groupBy("key", "_whole").agg(
            F.count("*").alias("_n"), F.min(F.struct("node", "start", "spare", "skip", "size", "body")).alias("_one")
        ))
        found.append(keyed.join(kinds.where("_n > 1").select("key", "_whole"), ["key", "_whole"], "left_semi").select(
            "node", F.col("start").alias("begin"), (F.col("start") + F.col("spare") + length).alias("end")
        ))
        sizes = checkpointed(kinds.groupBy("key").agg(F.count("*").alias("_n")).where("_n > 1"))
        kinds = kinds.select("key", "_one.*")
        found.append(_spans_within(kinds.join(sizes.where(F.col("_n") <= most).select("key"), "key", "left_semi"), length))
        large = sizes.where(F.col("_n") > most).select("key")
        if large.isEmpty():
            return found
        rows = kinds.join(large, "key", "left_semi")


def repeated_spans(texts: DataFrame, length: int = 200, most: int = 100_000) -> DataFrame:
    """``node``, ``begin`` and ``end``: bytes of ``texts`` (long ``node``, binary ``text``) that repeated passages cover.

    Spans may overlap or reach past the ends of a text, by what surrounds it.
    """
    if length < 2 * GRAM:
        raise ValueError(f"passages must have at least {2 * GRAM} bytes")
    # Found twice rather than stored: they would take as much room as the texts.
    anchors = in_small_batches(texts).mapInArrow(
        lambda batches: _anchors(batches, length), "node long, at int, more int, anchor long, around long"
    )
    # Stored before they are joined: Spark only splits a hot key between two plain shuffles.
    places = F.sum(F.when(F.col("more") > 0, 2).otherwise(1))
    again = checkpointed(anchors.groupBy("anchor").agg(places.alias("_n")).where("_n > 1").select("anchor"))
    shared = checkpointed(anchors.join(again, "anchor", "left_semi"))
    kinds = checkpointed(shared.groupBy("anchor", "around").agg(places.alias("n"), F.min(F.struct("node", "at")).alias("one")))
    spans = shared.join(kinds.where("n > 1").select("anchor", "around"), ["anchor", "around"], "left_semi").select(
        "node", (F.col("at") - (length - GRAM)).alias("begin"), (F.col("at") + F.col("more") + length).alias("end")
    )
    sizes = checkpointed(kinds.groupBy("anchor").agg(F.count("*").alias("_n")).where("_n > 1"))

    def surroundings(of: DataFrame) -> DataFrame:
        wanted = (
            kinds.join(of.select("anchor"), "anchor", "left_semi").groupBy(F.col("one.node").alias("node"))
            .agg(F.collect_list(F.struct(F.col("one.at").alias("at"), "anchor")).alias("wanted"))
        )
        return texts.join(wanted, "node").dropDuplicates(["node"]).mapInArrow(
            lambda batches: _surroundings(batches, length), "key long, node long, start int, spare int, skip int, size int, body binary"
        )

    spans = spans.union(_spans_within(surroundings(sizes.where(F.col("_n") <= most)), length))
    large = sizes.where(F.col("_n") > most)
    if not large.isEmpty():
        for found in _split_groups(surroundings(large), length, most):
            spans = spans.union(found)
    return spans


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, kept = [], []
        for text, found in zip(batch.column("_text").to_pylist(), batch.column("_found").to_pylist()):
            merged: list[list[int]] = []
            for span in sorted((max(f["begin"], 0), min(f["end"], len(text))) for f in found or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            cuts = [0, *(edge for span in merged for edge in span), len(text)]
            spans.append([{"begin": a, "end": b} for a, b in merged])
            kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
        span = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), pa.array(spans, span), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "spans", "kept"],
        )


def without_repeats(docs: DataFrame, length: int = 200, most: int = 100_000) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``; other columns are ignored) without its repeated passages.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the bytes removed, in order, none touching the next)
    and ``kept``, the remaining UTF-8 bytes; a cut may fall within a character. Passages never cross
    documents. All copies go, the first as well. Null texts count as empty. A row repeated with its
    id repeats every passage it holds. An empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    keyed = rows.withColumn("node", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(keyed.where(F.octet_length("text") >= length).select("node", "text"), length, most)
    found = checkpointed(spans.groupBy("node").agg(F.collect_set(F.struct("begin", "end")).alias("_found")))
    joined = keyed.join(found, "node", "left").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.col("text").alias("_text"), "_found")
    return in_small_batches(joined).mapInArrow(_cut, "doc_id long, n_bytes long, spans array<struct<begin int, end int>>, kept binary")
