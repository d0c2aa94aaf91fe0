"""Words that are one edit apart, and the common spelling that each variant stands for.

Near words are found through an index of grams of variable length. Grams that are frequent among the
distinct words are extended by one letter at a time until they are rare, so no posting list is
long; the dictionary of frequent grams has a fixed size. Each word then has one gram per letter. One
edit changes only grams that read the edited letter, and the most that any single edit can change is
known for each word. So a near word must stand in one of that many lists plus one, and the
shortest lists of the word are taken. What meets there is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.exact_duplicates import lower_ascii
from cohortkit.session import checkpointed

LETTERS = "[A-Za-zÀ-ÿ]"
SHORTEST_GRAM, LONGEST_GRAM = 2, 5


def word_counts(docs: DataFrame, min_length: int = 6, least: int = 5) -> DataFrame:
    """``word`` and ``n``: runs of at least ``min_length`` letters in ``text`` that occur ``least`` times or more."""
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def frequent_grams(words: DataFrame, most: int) -> set[str]:
    """Grams that make up more than one in ``most`` of all grams of the distinct words: fewer than ``most``."""
    grams = None
    for length in range(SHORTEST_GRAM, LONGEST_GRAM):
        places = F.sequence(F.lit(1), F.length("word") + 3 - length)
        found = words.select(F.concat(F.lit("^"), "word", F.lit("$")).alias("_w"), F.explode(places).alias("_at")).select(
            F.substring("_w", F.col("_at"), F.lit(length)).alias("gram")
        )
        grams = found if grams is None else grams.union(found)
    counts = checkpointed(grams.groupBy("gram").agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return {row.gram for row in counts.where(F.col("n") * most > total).select("gram").collect()}


def variable_grams(word: str, frequent: set[str]) -> tuple[list[str], int]:
    """The gram from each letter on, and how many of them one edit can change at most.

    A gram ends as soon as it is not frequent. ``^`` and ``$`` stand for the ends of the word.
    """
    text = f"^{word}$"
    grams, reading = [], np.zeros(len(text) + 1, int)
    for start in range(len(text) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < min(start + LONGEST_GRAM, len(text)) and text[start:end] in frequent:
            end += 1
        grams.append(text[start:end])
        reading[start] += 1
        reading[end] -= 1
    return grams, int(np.cumsum(reading)[1:].max())


def near_words(words: DataFrame, most_frequent: int = 1 << 16) -> DataFrame:
    """``word`` and ``near``, both ways: all pairs of distinct ``words`` that one inserted, deleted or replaced letter parts.

    Words must have at least ``LONGEST_GRAM`` letters; the distance counts code points.
    """
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, most_frequent))

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(word, len(word), gram, at, touched)
                    for word in batch.column("word").to_pylist()
                    for grams, touched in [variable_grams(word, frequent.value)]
                    for at, gram in enumerate(grams)]
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.string(), pa.int32(), pa.string(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "size", "gram", "at", "touched"])

    postings = checkpointed(words.select("word").mapInArrow(posted, "word string, size int, gram string, at int, touched int"))
    lists = postings.groupBy("gram", "at", "size").agg(F.count("*").alias("_n"))
    shortest = F.row_number().over(Window.partitionBy("word").orderBy("_n", "at"))
    probes = postings.join(lists, ["gram", "at", "size"]).withColumn("_rank", shortest).where(F.col("_rank") <= F.col("touched") + 1)
    # A word looks for others of its length or one letter longer; those find it in turn.
    places = F.array(*[F.struct((F.col("at") + a).alias("at"), (F.col("size") + s).alias("size")) for a, s in ((0, 0), (0, 1), (1, 1))])
    asked = probes.select(F.col("word").alias("near"), "gram", F.inline(places))
    met = asked.join(postings.select("word", "gram", "at", "size"), ["gram", "at", "size"])
    found = met.where(F.levenshtein("word", "near", 1) == 1).select("word", "near")
    return found.union(found.select("near", "word")).distinct()


def spelling_groups(words: DataFrame, ratio: int = 5, most_frequent: int = 1 << 16) -> DataFrame:
    """The common spelling of each word in ``words`` (distinct ``word``, count ``n``; others are ignored).

    ``form`` is the most frequent near word (ties: the first in code-point order) if it is at least
    ``ratio`` times as frequent, else null; ``form_n`` is its count. ``root`` follows forms to the
    last. ``n_near`` counts near words. Every word has one row, also without near words.
    """
    words = checkpointed(words.select("word", "n"))
    links = near_words(words, most_frequent).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = links.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best")
    )
    follows = F.col("_near_n") >= ratio * F.col("n")
    formed = checkpointed(
        words.join(best, "word", "left").withColumn("_near_n", -F.col("_best.less"))
        .select("word", F.when(follows, F.col("_best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                F.when(follows, F.col("_near_n")).alias("form_n"))
    )
    # Each form is ratio times as frequent as the last, so chains are short; every round doubles the steps.
    root = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = root.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = checkpointed(root.join(further, "root", "left"))
        root = moved.select("word", F.coalesce("_next", "root").alias("root"))
        if moved.where("_next IS NOT NULL").isEmpty():
            break
    return formed.join(root, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
