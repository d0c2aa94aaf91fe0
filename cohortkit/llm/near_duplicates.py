"""Near-duplicate documents by an inverted join over MinHash signatures.

1. Each text becomes its set of word shingles, and the set a signature of ``COORDINATES``
   minimum hashes. Documents with the same set form one class and are compared as one.
2. Classes are posted under each coordinate-value pair. Two sets above the threshold agree in at
   least ``agree`` coordinates, so they meet under one of the rarest pairs of each (its prefix);
   common pairs are left out of the join without losing a link.
3. Within a posting list the agreeing coordinates are counted. A class that has joined a group is
   skipped from then on, so a list of a thousand copies costs steps and rows in proportion to its
   length, not to its pairs. Long lists are split into bounded tiles.
4. What hangs together so far is confirmed on the full shingle sets, again tile by tile, and the
   confirmed links give the final groups.

Signatures are the only chance involved: a pair just at a similarity of 0.8 is missed with a
probability of 3 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import in_small_batches
from cohortkit.llm.components import whole_groups
from cohortkit.operators.components import connected_components
from cohortkit.session import checkpointed

COORDINATES = 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_RANDOM = np.random.default_rng(20)
#: A random number for each byte; A-Z share those of a-z.
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_FACTORS = _RANDOM.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(int(_STEP), -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the rolling hash's step and of its inverse, as far as texts have needed them."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            for name, step in (("up", _STEP), ("down", _UNSTEP)):
                powers = np.full(n, step)
                powers[0] = 1
                setattr(cls, name, np.multiply.accumulate(powers))


def shingle_hashes(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashed word shingles of each text, sorted and distinct, and their bounds.

    ``data`` holds the UTF-8 bytes of all texts and ``bounds`` where each begins and ends. Words
    are runs of bytes other than ASCII white space, compared after lower-casing A-Z. A text of
    fewer than ``width`` words has them all as its one shingle; one without words has none.
    """
    n_texts = len(bounds) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(n_texts + 1, np.int64)
    _Powers.reach(len(data) + 1)
    inside = ~_SPACE[data]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    cut = bounds[:-1][bounds[:-1] < len(data)]
    before[cut] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.append(~inside[1:], True)
    after[cut[cut > 0] - 1] = True
    ends = np.flatnonzero(inside & after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _Powers.up[: len(data)], out=sums[1:])
    words = _mixed((sums[ends] - sums[starts]) * _Powers.down[starts] + (ends - starts).astype(np.uint64))
    first = np.searchsorted(starts, bounds)
    counts = np.diff(first)
    text = np.repeat(np.arange(n_texts), counts)
    shingles = words.copy()
    left = first[1:][text] - np.arange(len(words))
    for k in range(1, width):
        more = np.flatnonzero(left > k)
        shingles[more] = _mixed(shingles[more] * _STEP + words[more + k])
    whole = (left >= width) | (np.arange(len(words)) == first[:-1][text])
    shingles, text = shingles[whole], text[whole]
    begin = np.searchsorted(text, np.arange(n_texts + 1))
    parts = [np.unique(shingles[a:b]) for a, b in zip(begin, begin[1:])]
    return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def _texts(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of about ``most`` bytes of a column of texts: first and last row, bytes and bounds."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, end, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def _set_ids(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each whole set; that of an empty set is 0."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(sets + _STEP))])
    return _mixed(total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in _texts(batch.column("text")):
                sets, at = shingle_hashes(data, bounds, width)
                full = np.flatnonzero(np.diff(at))
                low = np.zeros((b - a, COORDINATES), np.int32)
                for k, factor in enumerate(_FACTORS if len(full) else ()):
                    low[full, k] = (np.minimum.reduceat(sets * factor, at[full]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                signature = pa.ListArray.from_arrays(np.arange(0, low.size + 1, COORDINATES, dtype=np.int32), low.ravel())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(a, b - a) for c in ("key", "text_id")), pa.array(np.diff(at)), pa.array(_set_ids(sets, at)), signature],
                    ["key", "text_id", "n_shingles", "node", "signature"],
                )

    return run


def _keys() -> tuple[Column, Column]:
    """A key that is never null, the id or else a hash of the text, and the hash of the text."""
    text_id = F.xxhash64(F.col("text").cast("string"))
    return F.coalesce(F.col("doc_id").cast("long"), text_id), text_id


def _keyed(docs: DataFrame) -> DataFrame:
    key, text_id = _keys()
    return in_small_batches(docs).select(key.alias("key"), text_id.alias("text_id"), F.col("text").cast("string").alias("text"))


def _tiles(size: Column, item: Column, most: int) -> Column:
    """The tiles that an item of a group of ``size`` belongs to, so that any two items share one."""
    blocks = F.ceil(size / most).cast("int")
    own = F.pmod(F.xxhash64(item), blocks).cast("int")
    return F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other))


def _by_tile(rows: DataFrame, group: list[str]) -> DataFrame:
    return rows.withColumn("tile", F.xxhash64(*group)).drop(*group).repartition("tile").sortWithinPartitions("tile")


def _joined(n: int, like) -> Iterator[tuple[int, int]]:
    """Pairs ``(first of its group, item)``, where ``like(i, rest)`` tells which of ``rest`` resemble ``i``.

    What has joined a group is never compared with that group again.
    """
    rest = np.arange(n)
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        open_items = [root]
        while open_items and len(rest):
            hits = like(open_items.pop(), rest)
            joined, rest = rest[hits], rest[~hits]
            open_items.extend(joined)
            for item in joined:
                yield root, item


def _edges(a: list[int], b: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _count_collisions(agree: int):
    """Links of classes that agree in ``agree`` coordinates within each posting list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "tile"):
            nodes = table["node"].to_numpy()
            rows = table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
            sizes = np.diff(bounds)
            pair = bounds[:-1][sizes == 2]
            pair = pair[(rows[pair] == rows[pair + 1]).sum(1) >= agree]
            a, b = nodes[pair].tolist(), nodes[pair + 1].tolist()
            for at, n in zip(bounds[:-1][sizes > 2], sizes[sizes > 2]):
                own = rows[at : at + n]
                for i, j in _joined(n, lambda i, rest: (own[rest] == own[i]).sum(1) >= agree):
                    a.append(nodes[at + i])
                    b.append(nodes[at + j])
            yield _edges(a, b)

    return run


def _confirm(percent: int):
    """Links of classes whose sets share ``percent`` of their union, within each tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "tile"):
            nodes, column, a, b = table["node"].to_numpy(), table["shingles"], [], []
            for at, end in zip(bounds, bounds[1:]):
                _, first = np.unique(nodes[at:end], return_index=True)
                own = [np.frombuffer(column[int(at + i)].as_buffer(), np.uint64) for i in first]
                sizes = np.array([len(x) for x in own])
                values, where = np.unique(np.concatenate(own), return_inverse=True)
                begin = np.concatenate([[0], np.cumsum(sizes)])
                marked = np.zeros(len(values), np.int64)

                def like(i: int, rest: np.ndarray) -> np.ndarray:
                    marked[where[begin[i] : begin[i + 1]]] = 1
                    shared = np.add.reduceat(marked[where], begin[:-1])[rest]
                    marked[where[begin[i] : begin[i + 1]]] = 0
                    return 100 * shared >= percent * (sizes[rest] + sizes[i] - shared)

                for i, j in _joined(len(own), like):
                    a.append(nodes[at + first[i]])
                    b.append(nodes[at + first[j]])
            yield _edges(a, b)

    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in _texts(batch.column("text")):
                sets, at = shingle_hashes(data, bounds, width)
                shingles = [sets[i:j].tobytes() for i, j in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(_set_ids(sets, at)), pa.array(shingles, pa.binary())], ["node", "shingles"])

    return run


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, agree: int = 16, list_tile: int = 1024, set_tile: int = 256
) -> DataFrame:
    """The group of near-duplicates of each document.

    Documents are linked when their sets of ``width``-word shingles share at least ``percent`` of
    their union. Returns per row of ``docs``: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id reachable over links, itself included) and ``kept`` (whether
    that is the document itself). Columns other than ``doc_id`` and ``text`` are ignored. Null and
    empty texts, and those of white space alone, have empty sets and are linked with nothing.
    Rows that share an id and a text are one document; each other text of an id has a group of its
    own. An empty table gives an empty result.
    """
    return _groups(docs, width, percent, agree, list_tile, set_tile).drop("text_id")


def _groups(docs: DataFrame, width: int = 5, percent: int = 80, agree: int = 16, list_tile: int = 1024, set_tile: int = 256) -> DataFrame:
    """The result of :func:`near_duplicate_groups` with ``text_id``, the hash of each text."""
    signed = checkpointed(
        _keyed(docs).mapInArrow(_signatures(width), "key long, text_id long, n_shingles long, node long, signature array<int>")
    )
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(F.min("key").alias("key"), F.first("signature").alias("signature"))
    nodes = checkpointed(nodes)

    posted = nodes.select("node", F.posexplode("signature").alias("k", "value")).select(
        "node", F.shiftleft(F.col("k").cast("long"), 32).bitwiseOR(F.col("value").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))).alias("token")
    )
    common = checkpointed(posted.groupBy("token").agg(F.count("*").alias("n")).where("n > 1"))
    rarest = F.slice(F.array_sort("tokens"), 1, F.size("tokens") - agree + 1)
    prefixes = (
        posted.join(common, "token")
        .groupBy("node")
        .agg(F.collect_list(F.struct("n", "token")).alias("tokens"))
        .where(F.size("tokens") >= agree)
        .join(nodes.select("node", "signature"), "node")
        .select("node", "signature", F.explode(rarest).alias("t"))
        .select("node", "signature", "t.token", F.explode(_tiles(F.col("t.n"), F.col("node"), list_tile)).alias("part"))
    )
    alike = connected_components(_by_tile(prefixes, ["token", "part"]).mapInArrow(_count_collisions(agree), "a long, b long"))

    sizes = alike.groupBy("component").count()
    members = checkpointed(
        alike.join(sizes, "component").join(nodes.select("node", "key"), "node").select("node", "key", "component", "count")
    )
    sets = _keyed(docs).join(members.select("key"), "key", "left_semi").mapInArrow(_full_sets(width), "node long, shingles binary")
    tiles = sets.join(members.drop("key"), "node").select(
        "node", "shingles", "component", F.explode(_tiles(F.col("count"), F.col("node"), set_tile)).alias("part")
    )
    links = connected_components(_by_tile(tiles, ["component", "part"]).mapInArrow(_confirm(percent), "a long, b long"))

    firsts = links.join(nodes.select("node", "key"), "node").groupBy("component").agg(F.min("key").alias("component_id"))
    linked = links.join(firsts, "component").select("node", "component_id")
    groups = checkpointed(nodes.select("node", "key").join(linked, "node", "left").select("node", F.coalesce("component_id", "key").alias("component_id")))
    return (
        signed.withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node")))
        .join(groups, "node", "left")
        .select(F.col("key").alias("doc_id"), "text_id", "n_shingles", F.coalesce("component_id", "key").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns kept.

    Takes the options of :func:`near_duplicate_groups`. If several texts share an id, only those
    that resemble another document go.
    """
    dropped = checkpointed(_groups(docs, **options).where("NOT kept").select(F.col("doc_id").alias("_key"), F.col("text_id").alias("_text_id")))
    key, text_id = _keys()
    return docs.withColumn("_key", key).withColumn("_text_id", text_id).join(dropped, ["_key", "_text_id"], "left_anti").select(*docs.columns)
