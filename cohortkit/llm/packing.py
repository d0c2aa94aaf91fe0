"""Packing token sequences by best-fit decreasing.

Documents are turned into token ids, only those longer than a sequence are cut, and the pieces
are placed into sequences of fixed length. Longest pieces go first, each into the open sequence
with the least room that still takes it. Rooms are whole numbers below the sequence length, so a
segment tree over them finds that sequence in logarithmic time, whatever the number of open ones.

Pieces are dealt into shards of bounded size and packed in parallel; a shard leaves at most a few
sequences partly open, and those are emptied and packed again together, so sharding costs next to
nothing. Texts stay where they are read: only lengths travel.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import in_small_batches
from cohortkit.session import checkpointed

#: How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
PIECES = "array<struct<start:bigint,length:bigint,ids_crc32:bigint>>"


@lru_cache(maxsize=2)
def vocabulary(ranks_file: str):
    """The byte-pair vocabulary in ``ranks_file``, which holds one ``base64 rank`` a line."""
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, Path(ranks_file).read_bytes().splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode(text: str, ranks_file: str) -> bytes:
    """The token ids of ``text`` as little-endian unsigned 32-bit numbers."""
    return vocabulary(ranks_file).encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


def cut(ids: bytes, longest: int) -> list[tuple[int, int, int]]:
    """``(start, length, crc32)`` of each piece of ``ids``; only the first may be shorter."""
    n = len(ids) // 4
    first = n % longest or longest
    bounds = [0, *range(first, n + 1, longest)]
    return [(a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for a, b in zip(bounds, bounds[1:])]


def tokenized_pieces(docs: DataFrame, ranks_file: str, longest: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``."""
    end = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf(PIECES)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"start": a, "length": n, "ids_crc32": c} for a, n, c in cut(encode(t, ranks_file) + end, longest)] for t in texts], dtype=object)

    return (
        in_small_batches(docs).select("doc_id", pieces(F.coalesce("text", F.lit(""))).alias("pieces"))
        .select("doc_id", F.posexplode("pieces").alias("piece", "p"))
        .select("doc_id", "piece", "p.*")
    )


class OpenSequences:
    """The open sequences by room, with a segment tree that finds the tightest one."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(self.leaves)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns ``(room, sequence)`` with the least room from ``length`` on."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.by_room[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length its sequence (from 0) and its offset there."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_sequences, used = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_sequences.take(length) if length < capacity else None
        if found is None:
            room, at = capacity, used
            used += 1
        else:
            room, at = found
        sequence[i], offset[i] = at, capacity - room
        if room > length:
            open_sequences.add(room - length, at)
    return sequence, offset


def _packed(pieces: DataFrame, shard_size: int, capacity: int, tag: int) -> DataFrame:
    """``pieces`` packed shard by shard; ``filled`` is the length of each one's sequence."""
    shards = max(1, -(-pieces.count() // shard_size))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit_decreasing(shard["length"].to_numpy(), capacity)
        filled = np.bincount(sequence, weights=shard["length"])[sequence].astype(np.int64)
        ids = (shard["shard"].to_numpy(np.int64) << 32) + (sequence << 1) + tag
        return shard.assign(sequence_id=ids, offset=offset, filled=filled).drop(columns="shard")

    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)))
    schema = "doc_id {}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, filled long"
    return dealt.groupBy("shard").applyInPandas(pack, schema.format(pieces.schema["doc_id"].dataType.simpleString()))


def pack_documents(
    docs: DataFrame, ranks_file: str, longest: int = 1024, end_id: int = 2, shard_size: int = 4096, full: float = 0.98
) -> DataFrame:
    """Every piece of ``docs`` with its place in a sequence of at most ``longest`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``.
    Columns other than ``doc_id`` and ``text`` are ignored. A null or empty text is the end id
    alone. Repeated rows are packed once each. An empty table gives an empty result. Sequences
    filled below ``full`` in their shard are packed again with those of the other shards.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    pieces = checkpointed(tokenized_pieces(docs, ranks_file, longest, end_id))
    first = checkpointed(_packed(pieces, shard_size, longest, 0))
    loose = F.col("filled") < full * longest
    again = _packed(first.where(loose).select(*columns), shard_size, longest, 1)
    return first.where(~loose).union(again).drop("filled")
