"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram is the product of its letters' vectors,
each permuted by its place, a text the sum of its n-grams, and a language the sum of its texts.
Unlike n-grams are nearly orthogonal, so the cosine of two such vectors tells how alike their
n-gram profiles are, with a fixed number of dimensions however many n-grams there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import in_small_batches

DIMENSIONS = 512
CLASSES = 64
_LETTERS = np.random.default_rng(3).choice(np.array([-1, 1], np.float32), (CLASSES, DIMENSIONS))


def _letter_classes() -> np.ndarray:
    """The class of each character: 0 for what is no letter, a to z, and 37 for others."""
    classes = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = ord(char.lower()[0])
            classes[code] = low - 96 if low < 128 else 27 + low % 37
    return classes


_CLASS = _letter_classes()


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram codes of all texts and the number of the text of each; other characters become one gap."""
    joined = " \n " + " \n ".join(texts) + " \n "
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(t) + 3 for t in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)
    owner = np.concatenate([[0, 0, 0], owner])
    kinds = _CLASS[codes].astype(np.int32)
    kept = np.concatenate([[True], (kinds[1:] > 0) | (kinds[:-1] > 0)])
    kinds, owner = kinds[kept], owner[kept]
    grams = kinds[:-2] << 12 | kinds[1:-1] << 6 | kinds[2:]
    lettered = kinds[1:-1] > 0
    return grams[lettered], owner[1:-1][lettered]


def text_vectors(texts: list[str]) -> np.ndarray:
    """One vector of length one for each text; zero if it has no letter."""
    grams, owner = _trigrams(texts)
    used = np.flatnonzero(np.bincount(grams, minlength=CLASSES**3))
    place = np.zeros(CLASSES**3, np.int64)
    place[used] = np.arange(len(used))
    counts = np.bincount(owner * len(used) + place[grams], minlength=len(texts) * len(used)).reshape(len(texts), -1)
    bound = np.roll(_LETTERS, 2, 1)[used >> 12] * np.roll(_LETTERS, 1, 1)[used >> 6 & 63] * _LETTERS[used & 63]
    vectors = counts.astype(np.float32) @ bound
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _runs(texts: list[str], most: int = 1 << 20, most_texts: int = 512) -> Iterator[slice]:
    """Runs of at most ``most_texts`` texts of about ``most`` characters together.

    A run's trigram counts are a matrix of its texts by its distinct trigrams, so both are bounded.
    """
    at = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= most or i + 1 - at >= most_texts:
            yield slice(at, i + 1)
            at, total = i + 1, 0
    if at < len(texts):
        yield slice(at, len(texts))


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), object)
        for run in _runs(texts):
            vectors = text_vectors(texts[run])
            for lang in set(langs[run]):
                sums[lang] = sums.get(lang, 0) + vectors[langs[run] == lang].sum(0, dtype=np.float64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["lang", "vector"]
    )


def fit(examples: DataFrame, most_per_language: int = 5_000, tasks: int = 8) -> dict[str, np.ndarray]:
    """A prototype vector for each language of ``examples`` (``doc_id``, ``text``, ``lang``).

    About ``most_per_language`` texts of each language are used at most, chosen by the hash of
    their id. Rows without text or language are left out. The languages must be few enough for
    their prototypes to fit the driver; so do their shares, which go to every task.
    """
    examples = examples.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    shares = examples.groupBy("lang").agg((F.lit(most_per_language) / F.count("*")).alias("share"))
    chosen = examples.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    sums: dict[str, np.ndarray] = {}
    for lang, vector in chosen.select("text", "lang").repartition(tasks).mapInArrow(_bundle, "lang string, vector array<double>").collect():
        sums[lang] = sums.get(lang, 0) + np.array(vector)
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in sorted(sums.items())}


def with_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest language of the whole text, and ``score``, its cosine.

    The language is ``und`` and the score 0 if the text is null or has no letter, or if there is
    no prototype. Equal cosines go to the first language by name. Negative cosines count as 0.
    """
    names = np.array([*prototypes, "und"], object)
    matrix = np.array([*prototypes.values()], np.float32).reshape(-1, DIMENSIONS).T

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch]
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for run in _runs(texts) if len(prototypes) else ():
                vectors = text_vectors(texts[run])
                cosines = vectors @ matrix
                lettered = vectors.any(1)
                best[run] = np.where(lettered, cosines.argmax(1), len(names) - 1)
                score[run] = np.where(lettered, np.clip(cosines.max(1), 0, 1), 0)
            yield pd.DataFrame({"lang_pred": names[best], "score": score})

    return in_small_batches(docs).withColumn("_language", predict(F.col("text").cast("string"))).select(*docs.columns, "_language.lang_pred", "_language.score")
