"""Toxicity scores by noisy-channel deobfuscation.

Insults are often disguised: ``1d10t``, ``i d i o t``, ``stuuupid``. A disguised token is read as
a lattice: each character may stand for itself, for the letters it imitates, or for nothing, and
a repeated one for one or two letters. Viterbi finds the reading that a character language model,
counted over all documents, finds likeliest. The restored words are then scored by how much
oftener they, or words of the same beginning, occur in toxic than in other labelled documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import in_small_batches

#: Letters that a character imitates.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
PLAIN = re.compile(r"[^\W\d_]+")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
#: Edge characters that imitate no letter.
SILENT_EDGES = re.compile(r"^(?:[^\w@$!|+(]|_)+|(?:[^\w@$!|+(]|_)+$")
LOOKALIKE = re.compile(f"[{re.escape(''.join(LOOKALIKES))}]")
REPEATED = re.compile(r"(.)\1")
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
UNITS = re.compile(r"(.)\1*", re.S)
#: Classes of the bytes of lower-cased text: 0 for what is no letter, 1 to 26, and five for others.
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = 27 + np.arange(128) % 5
FEATURES = 1 << 20
STRONGEST = 3


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(32**3, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            codes = _CLASS[np.frombuffer(b" " + text.as_buffer().to_pybytes() + b" ", np.uint8)]
            counts += np.bincount(codes[:-2] << 10 | codes[1:-1] << 5 | codes[2:], minlength=32**3)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["trigram", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a character class after two others, counted over every text of ``docs``."""
    texts = in_small_batches(docs).where("text IS NOT NULL").select(F.col("text").cast("string").alias("text"))
    counted = texts.mapInArrow(_count_trigrams, "trigram long, n long").groupBy("trigram").agg(F.sum("n"))
    counts = np.full(32**3, 0.1)
    for trigram, n in counted.collect():  # at most 32 ** 3 rows
        counts[trigram] += n
    counts = counts.reshape(32, 32, 32)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


@lru_cache(maxsize=100_000)
def _readings(char: str, times: int, letters: int) -> list[tuple[str, float, list[int]]]:
    """What ``times`` equal characters in a row may stand for, with its cost and character classes."""
    imitated = LOOKALIKES.get(char, "")
    one, two = [(x, -1.0) for x in imitated], [(x + y, -1.0) for x in imitated for y in imitated]
    if char.isalpha():
        found = [(char * 2, 0.0), (char, -0.5)] if times > 1 else [(char, 0.0)]
    elif letters and imitated:
        found = two if times > 1 and letters > 1 else one
    else:
        found = one + two * (times > 1) + [("", -2.0), (" ", -0.5)]
    return [(r, cost, _CLASS[np.frombuffer(r.encode("utf-8", "replace"), np.uint8)].tolist()) for r, cost in found]


def restore(token: str, model: np.ndarray, letters: int = 0) -> str:
    """The likeliest reading of a disguised lower-case ``token``; words are separated by spaces.

    With ``letters``, every lookalike stands for a letter, and repeated ones for so many (1 or 2).
    """
    chance = model.item
    paths = {0: (0.0, "")}  # by the classes of the last two characters
    for unit in UNITS.finditer(token):
        readings = _readings(unit[1], min(unit.end() - unit.start(), 2), letters)
        best: dict[int, tuple[float, str]] = {}
        for last, (score, text) in paths.items():
            for reading, cost, classes in readings:
                at, total = last, score + cost
                for c in classes:
                    at = at << 5 | c
                    total += chance(at)
                    at &= 1023
                if at not in best or total > best[at][0]:
                    best[at] = total, text + reading
        paths = best
    return max((score + chance(at << 5), text) for at, (score, text) in paths.items())[1]


def restored_words(token: str, model: np.ndarray) -> list[str]:
    """The words that a space-separated lower-case ``token`` may stand for.

    Short readings are likelier than long ones, so those that take every lookalike for a letter
    are added to the likeliest. Lookalikes at either edge may be punctuation or part of the word.
    """
    if token.isalpha() and not REPEATED.search(token):
        return [token]
    core = EDGES.sub("", token)
    if not any(map(str.isalpha, core)):
        return []
    found = PLAIN.findall(core)
    whole = SILENT_EDGES.sub("", token)
    if found == [core] == [whole] and not REPEATED.search(core):
        return found
    at = whole.index(core)
    for part in {core, whole, whole[at:], whole[: at + len(core)]}:
        if found != [part] or REPEATED.search(part):
            found += restore(part, model).split()
        if LOOKALIKE.search(part):
            found += restore(part, model, 1).split()
            if REPEATED.search(part):
                found += restore(part, model, 2).split()
    return list(dict.fromkeys(found))


def word_features(word: str) -> list[int]:
    """Hashes of a word and of its beginnings of three to six letters."""
    data = word.encode("utf-8", "replace")
    found = [zlib.crc32(data, 1) % FEATURES]
    if len(data) > 2:
        at = zlib.crc32(word[:2].encode("utf-8", "replace"))
        for letter in word[2:6]:
            at = zlib.crc32(letter.encode("utf-8", "replace"), at)
            found.append(at % FEATURES)
    return found


def tokens(text: str) -> set[str]:
    """Distinct lower-case tokens of a text; letters spaced out in a row are a token too."""
    text = text.lower()
    found = set(text.split())
    found.update(SPACED.findall(text))
    return found


@dataclass
class Scorer:
    """Scores texts; ``weights`` holds the evidence of each feature, ``curve`` the logistic fit."""

    model: np.ndarray
    weights: np.ndarray
    curve: np.ndarray
    remember: int = 200_000
    _known: dict[str, float] = field(default_factory=dict)

    def _weight(self, token: str) -> float:
        features = [f for word in restored_words(token, self.model) for f in word_features(word)]
        weight = self._known[token] = max(map(self.weights.item, features), default=0.0)
        return weight

    def evidence(self, text: str) -> list[float]:
        """The squared weights of the strongest tokens: one clear insult tells more than many faint hints."""
        if len(self._known) > self.remember:
            self._known.clear()
        known = self._known
        found = [known[t] if t in known else self._weight(t) for t in tokens(text)]
        return [w * w / 10 for w in sorted([0.0] * STRONGEST + [w for w in found if w > 0], reverse=True)[:STRONGEST]]

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        rows = np.array([self.evidence(t or "") for t in texts], float).reshape(-1, STRONGEST)
        return 1 / (1 + np.exp(-(rows @ self.curve[1:] + self.curve[0])))

    def __getstate__(self):
        return self.__dict__ | {"_known": {}}


def _count_features(model: np.ndarray, remember: int = 100_000):
    """How many toxic and other documents hold each feature, by half of the examples."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, known = np.zeros((4, FEATURES), np.int32), {}
        for batch in batches:
            for text, toxic, half in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "half"))):
                held: set[int] = set()
                if len(known) > remember:
                    known.clear()
                for token in tokens(text):
                    if token not in known:
                        known[token] = [f for word in restored_words(token, model) for f in word_features(word)]
                    held.update(known[token])
                counts[2 * half + toxic, list(held)] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c[seen]) for c in counts)], ["feature", "c0", "t0", "c1", "t1"])

    return run


def _weights(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log ratio of a feature's rates, each moved towards no evidence by its standard error."""
    low = np.maximum(toxic - np.sqrt(toxic), 1e-9) / max(n_toxic, 1)
    high = (clean + np.sqrt(clean) + 0.5) / max(n_clean, 1)
    return np.maximum(np.log(low / high), 0).astype(np.float32)


def _logistic(rows: np.ndarray, toxic: np.ndarray, ridge: float = 0.01, steps: int = 30) -> np.ndarray:
    """Intercept and slopes of a logistic regression by Newton's method."""
    x, curve = np.column_stack([np.ones(len(rows)), rows]), np.zeros(rows.shape[1] + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(curve))
        curve = curve + np.clip(np.linalg.solve(hessian, x.T @ (toxic - p) - ridge * curve), -5, 5)
    return curve


def fit(docs: DataFrame, examples: DataFrame, most_examples: int = 20_000, tasks: int = 8) -> Scorer:
    """A scorer learned from ``examples`` (``doc_id``, ``text`` and ``toxic``, 0 or 1).

    At most about ``most_examples`` of them are used, chosen by the hash of their id. Half of them
    weigh the features while the others show how evidence turns into probability; the final
    weights come from all. The character model counts every text of ``docs``. Without a toxic or
    without another example nothing can be learned, and every score is 0.
    """
    model = character_model(docs)
    examples = examples.where("text IS NOT NULL AND toxic IN (0, 1)")
    share = min(1.0, most_examples / max(1, examples.count()))
    chosen = examples.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select(
        F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic"), F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).cast("int").alias("half")
    ).repartition(tasks)
    sizes = np.zeros((2, 2), int)
    for half, toxic, n in chosen.groupBy("half", "toxic").count().collect():
        sizes[half, toxic] = n
    counts = np.zeros((4, FEATURES))
    if sizes[:, 0].sum() == 0 or sizes[:, 1].sum() == 0:
        return Scorer(model, counts[0].astype(np.float32), np.array([-50.0, *[0.0] * STRONGEST]))
    counted = chosen.mapInArrow(_count_features(model), "feature long, c0 int, t0 int, c1 int, t1 int")
    summed = counted.groupBy("feature").agg(*(F.sum(c).alias(c) for c in ("c0", "t0", "c1", "t1")))
    table = summed.where("t0 + t1 > 0").toPandas()  # at most FEATURES rows; the others weigh nothing
    counts[:, table["feature"]] = table[["c0", "t0", "c1", "t1"]].to_numpy().T
    trial = Scorer(model, _weights(counts[1], counts[0], sizes[0, 1], sizes[0, 0]), np.zeros(STRONGEST + 1))

    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        return texts.map(trial.evidence)

    shown = chosen.where("half = 1").select(evidence("text").alias("e"), "toxic").toPandas()  # at most most_examples rows
    curve = np.array([-50.0, *[0.0] * STRONGEST])
    if shown["toxic"].nunique() == 2:
        curve = _logistic(np.array(shown["e"].tolist(), float), shown["toxic"].to_numpy(float))
    return Scorer(model, _weights(counts[1] + counts[3], counts[0] + counts[2], sizes[:, 1].sum(), sizes[:, 0].sum()), curve)


def with_score(docs: DataFrame, scorer: Scorer, name: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text, from 0 to 1. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        for texts in batches:
            yield pd.Series(own.scores(texts))

    return in_small_batches(docs).withColumn(name, score(F.col("text").cast("string")))
