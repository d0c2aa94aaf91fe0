"""Phrases whose words stand together far more often than their parts do.

Phrases of up to ``LONGEST`` words are counted in tries: under the first words of a phrase hangs a
container that maps its further words to a count, and a container that grows too large bursts into
one per next word. When a task's trie is full, its largest subtrees leave as runs of phrases in
order. Spark merges all runs, each partition a range of phrases, and adds up their counts.

Only phrases that can be frequent enter a trie. Two earlier passes add up how many phrases fall into each
of a number of buckets, two for each phrase: first words and pairs, then the longer phrases whose pairs can all
be frequent. A phrase can only be frequent if both its buckets and those of all its parts reach the threshold,
so this leaves out rare phrases and nothing else. The tables of buckets grow with the corpus up to ``MOST_BITS``;
beyond about 10 GB of text, more and more rare phrases go through the tries.

Every task sends its own count of each frequent phrase, so texts are read in one task per core
(``spark.default.parallelism``), however many partitions they come in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.batches import in_small_batches
from cohortkit.session import checkpointed

LONGEST = 5
SLICE_BITS = 16
LEAST_BITS, MOST_BITS = 20, 27
BYTES_PER_BUCKET = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLANK, _CUT = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = _BLANK
_KIND[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = _CUT
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93)


def _table(length: int) -> int:
    """Which table of buckets holds phrases of ``length`` words."""
    return int(length > 2)


class _Words:
    """The words of a batch of texts: a code for each, their spelling, and which pieces they belong to."""

    def __init__(self, batch: pa.RecordBatch):
        texts = batch.column("text").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        kind = _KIND[raw]
        inside = kind == 0
        before = np.concatenate([[False], inside[:-1]])[: len(raw)]
        edges = offsets[:-1][offsets[:-1] < len(raw)]
        before[edges] = False
        starts = np.flatnonzero(inside & ~before)
        cuts = kind == _CUT
        cuts[edges] = True
        # A text that begins with a word starts a new piece there; one that begins with a mark does so anyway.
        self.piece = np.cumsum(cuts)[starts]
        languages = batch.column("lang").dictionary_encode()
        text = np.searchsorted(offsets, starts, "right") - 1
        self.lang = languages.indices.to_numpy()[text]
        self.langs = languages.dictionary.to_pylist()
        position = np.cumsum(inside)
        bounds = np.append(position[starts] - 1, position[-1] if len(raw) else 0).astype(np.int32)
        letters = _LOWER[raw[inside]]
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]).dictionary_encode()
        self.code = words.indices.to_numpy().astype(np.int64)
        self.spelling = np.array(words.dictionary.to_pylist(), object)

    def candidates(self, bits: int, tables: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, the two buckets of the phrase from each word on, and whether it may be frequent.

        ``tables`` has a bit for each of the 2 ** ``bits`` buckets: the first for words and pairs, the second for longer phrases.
        """
        hashes = pd.util.hash_array(self.spelling) if len(self.spelling) else np.zeros(0, np.uint64)
        seeds = pd.util.hash_array(np.array(self.langs, object)) if self.langs else np.zeros(0, np.uint64)
        single = hashes[self.code]
        running = seeds[self.lang] ^ single
        passed = np.ones(len(running), bool)
        for length in range(1, LONGEST + 1):
            if length > 1:
                running = running[:-1] * _STEP + single[length - 1 :]
                running ^= running >> np.uint64(29)
                # A phrase of n words needs both its parts of n - 1 words.
                passed = passed[:-1] & passed[1:] & (self.piece[: len(running)] == self.piece[length - 1 :])
            # Each half of the table has its own bucket, so a rare phrase must meet frequent ones in both to pass.
            halves = [(_mixed(running + np.uint64(half)) >> np.uint64(65 - bits)).astype(np.int64) + (half << (bits - 1)) for half in (0, 1)]
            pair = np.stack(halves)
            if _table(length) < len(tables):
                table = tables[_table(length)]
                for bucket in pair:
                    passed = passed & (table[bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8) & 1).view(bool)
            yield length, pair, passed
            if len(running) < 2:
                break


def _bucket_counts(batches: Iterator[pa.RecordBatch], least: int, bits: int, tables: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """What each task finds per bucket of the table after ``tables``, ``least`` at most, in slices."""
    counts = np.zeros(1 << bits, np.uint8)
    for batch in batches:
        for length, buckets, passed in _Words(batch).candidates(bits, tables):
            if _table(length) > len(tables):
                break
            if _table(length) == len(tables):
                at, n = np.unique(buckets[:, passed], return_counts=True)
                counts[at] = np.minimum(counts[at] + n, least)
    for part, values in enumerate(counts.reshape(-1, 1 << SLICE_BITS)):
        if values.any():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([values.tobytes()])], ["part", "counts"])


def _added(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """One bit per bucket of each slice: whether all tasks together reach ``least``."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(*(column.to_pylist() for column in batch.columns)):
            total = sums.setdefault(part, np.zeros(1 << SLICE_BITS, np.uint8))
            np.minimum(total.astype(np.uint16) + np.frombuffer(counts, np.uint8), least, out=total, casting="unsafe")
    bits = [np.packbits(total >= least).tobytes() for total in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(bits, pa.binary())], ["part", "bits"])


class PhraseTrie:
    """Counts of phrases, each a tuple of words, in hash containers that burst as they grow."""

    def __init__(self, container: int = 4096, room: int = 1_000_000):
        self.container, self.room, self.size = container, room, 0
        self.top: dict = {}

    def add(self, phrase: tuple, n: int) -> None:
        node, depth = self.top.setdefault(phrase[:1], {}), 1
        while None in node:
            depth += 1
            node = node[None].setdefault(phrase[:depth], {})
        before = len(node)
        node[phrase] = node.get(phrase, 0) + n
        self.size += len(node) - before
        if len(node) > self.container and depth < len(phrase):
            under: dict = {}
            for other, count in node.items():
                under.setdefault(other[: depth + 1], {})[other] = count
            node.clear()
            node[None] = under

    def _phrases(self, node: dict) -> Iterator[tuple[tuple, int]]:
        if None in node:
            for under in node[None].values():
                yield from self._phrases(under)
        else:
            yield from node.items()

    def spill(self, share: float = 1.0) -> Iterator[list[tuple[tuple, int]]]:
        """Takes out the largest subtrees until ``share`` of all phrases is gone, each as a sorted run."""
        subtrees = {first: sorted(self._phrases(node)) for first, node in self.top.items()}
        target = self.size * (1 - share)
        for first in sorted(subtrees, key=lambda first: -len(subtrees[first])):
            if self.size <= target:
                break
            del self.top[first]
            self.size -= len(subtrees[first])
            yield subtrees[first]


def _runs(batches: Iterator[pa.RecordBatch], bits: int, tables: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Runs of phrases that may be frequent, and the number of all words per language (an empty phrase)."""
    trie, totals = PhraseTrie(), {}

    def written(run: list[tuple[tuple, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [
                pa.array([phrase[0] for phrase, _ in run], pa.string()),
                pa.array([b" ".join(phrase[1:]).decode() for phrase, _ in run], pa.string()),
                pa.array([len(phrase) - 1 for phrase, _ in run], pa.int32()),
                pa.array([n for _, n in run], pa.int64()),
            ],
            ["lang", "phrase", "words", "n"],
        )

    for batch in batches:
        words = _Words(batch)
        for lang, n in enumerate(np.bincount(words.lang, minlength=len(words.langs))):
            totals[words.langs[lang]] = totals.get(words.langs[lang], 0) + int(n)
        group = words.lang.astype(np.int64)
        for length, _, passed in words.candidates(bits, tables):
            at = np.flatnonzero(passed)
            if not len(at):
                break
            ids = group[at] * len(words.spelling) + words.code[at + length - 1]
            _, first, ids, n = np.unique(ids, return_index=True, return_inverse=True, return_counts=True)
            group = np.zeros(len(passed), np.int64)
            group[at] = ids
            codes = words.code[at[first][:, None] + np.arange(length)]
            for lang, phrase, count in zip(words.lang[at[first]].tolist(), words.spelling[codes].tolist(), n.tolist()):
                trie.add((words.langs[lang], *phrase), count)
        while trie.size > trie.room:
            yield from map(written, trie.spill(0.5))
    yield from map(written, trie.spill())
    yield written([((lang,), n) for lang, n in totals.items()])


def _bucket_bits(size: int) -> int:
    """The size of a table of buckets for ``size`` bytes of text, as a power of two."""
    return min(max((size // BYTES_PER_BUCKET).bit_length() + 1, LEAST_BITS), MOST_BITS)


def phrase_runs(docs: DataFrame, least: int = 100) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n``: what each task counts of the phrases that may occur ``least`` times."""
    if not 1 <= least <= 127:
        raise ValueError("the threshold must be from 1 to 127")
    context = docs.sparkSession.sparkContext
    texts = in_small_batches(docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang")))
    bits = _bucket_bits(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    texts = texts.coalesce(context.defaultParallelism)
    shared = context.broadcast([])
    for _ in range(_table(LONGEST) + 1):
        def found(batches: Iterator[pa.RecordBatch], known=shared) -> Iterator[pa.RecordBatch]:
            return _bucket_counts(batches, least, bits, known.value)

        parts = texts.mapInArrow(found, "part int, counts binary").repartition("part")
        table = np.zeros((1 << (bits - SLICE_BITS), 1 << (SLICE_BITS - 3)), np.uint8)
        for part, marks in parts.mapInArrow(lambda batches: _added(batches, least), "part int, bits binary").collect():
            table[part] = np.frombuffer(marks, np.uint8)
        shared = context.broadcast([*shared.value, table.ravel()])
    return texts.mapInArrow(lambda batches: _runs(batches, bits, shared.value), "lang string, phrase string, words int, n long")


def phrase_counts(docs: DataFrame, least: int = 100) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n``: phrases of 1 to 5 words that occur at least ``least`` times in a language.

    An empty phrase of 0 words holds the number of all words of each language.
    """
    runs = checkpointed(phrase_runs(docs, least))
    merged = runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return merged.where((F.col("n") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than chance has it.

    ``docs`` has ``text`` and ``lang`` (null: ``und``); other columns are ignored. Texts are lower-cased
    (A-Z only) and cut at punctuation and line breaks. A phrase of 2 to 5 words that occurs ``a`` times
    is cut in two where ``1000 a n / (l r)`` is lowest, rounded down, with ``n`` words in the language
    and ``l`` and ``r`` occurrences of the parts; ties go to the first cut. Phrases that only occur within
    a longer one are left out. Ties in rank go to the more frequent phrase, then by spelling. Null
    and empty texts have no words, and an empty table gives an empty result.
    """
    counts = checkpointed(phrase_counts(docs, least))
    sizes = counts.where("words = 0").select("lang", F.col("n").alias("_n"))
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    parts = counts.where("words > 0")
    rest = F.split("phrase", " ")
    shorter = phrases.where("words > 2").select("lang", "a", F.explode(F.array(
        F.array_join(F.slice(rest, F.lit(1), F.col("words") - 1), " "), F.array_join(F.slice(rest, F.lit(2), F.col("words") - 1), " ")
    )).alias("phrase"))
    within = shorter.groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    open_phrases = phrases.join(within, ["lang", "phrase"], "left").where("_longer IS NULL OR _longer < a")
    cut = open_phrases.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "*", F.array_join(F.slice(rest, F.lit(1), F.col("k")), " ").alias("_left"),
        F.array_join(F.slice(rest, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("_right"),
    )
    left = parts.select("lang", F.col("phrase").alias("_left"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("_right"), F.col("n").alias("r"))
    score = F.expr("(1000 * cast(a AS decimal(38,0)) * cast(_n AS decimal(38,0))) div (cast(l AS decimal(38,0)) * cast(r AS decimal(38,0)))")
    scored = (
        cut.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).join(F.broadcast(sizes), "lang")
        .withColumn("score", score)
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r", F.col("_n").alias("n"))).alias("_s"))
        .select("lang", "phrase", "a", "_s.l", "_s.r", "_s.n", "_s.score")
    )
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases: first the best of each share of them, then the best of those.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = scored.withColumn("_share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_share").orderBy(*best)))
    ranked = first.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
