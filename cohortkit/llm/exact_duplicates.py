"""Exact deduplication: a tree merge of sorted digest runs.

Every document becomes one small row (its id and a digest of its normalised text). The rows are
dealt into runs, each sorted by digest. In each round, groups of ``fan_in`` neighbouring runs
meet: their sorted rows are merged, and of equal digests one verified survivor and a count go on,
so what travels shrinks at every level and a text copied millions of times never meets in one task
as single rows. After the last round one logical run is left, still spread over the cluster by digest.

Only DataFrame functions are used. Texts are equal when they are identical after lower-casing
A-Z; a merge needs the SHA-256 digest, the byte length and a second hash to agree.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.session import checkpointed

TEXT_KEY = ("digest", "n_bytes", "check")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def text_digests(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and the columns that stand for its normalised text."""
    return docs.select("doc_id", lower_ascii(F.col("text")).alias("text")).select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("n_bytes"),
        F.xxhash64("text").alias("check"),
    )


def merge_runs(digests: DataFrame, runs: int = 64, fan_in: int = 8, keep: str = "largest") -> DataFrame:
    """Distinct texts with the id that stays (``keep_id``) and the number of rows (``group_size``).

    ``keep`` names the surviving id, ``largest`` or ``smallest``; null ids survive only in
    groups that hold no other.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    # Spark can't hash an aggregate whose result is a struct. It sorts instead, so each round merges sorted runs.
    survivor = best(F.when(F.col("keep_id").isNotNull(), F.struct("keep_id")))["keep_id"]
    level = digests.select(
        *TEXT_KEY,
        F.pmod(F.xxhash64("doc_id"), F.lit(runs)).alias("run"),
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
    )
    while True:
        level = level.groupBy("run", *TEXT_KEY).agg(survivor.alias("keep_id"), F.sum("group_size").alias("group_size"))
        if runs == 1:
            return level.drop("run")
        runs = -(-runs // fan_in)
        level = level.withColumn("run", F.floor(F.col("run") / fan_in).cast("long"))


def duplicate_groups(docs: DataFrame, runs: int = 64, fan_in: int = 8, keep: str = "largest") -> DataFrame:
    """Which document of each group of equal texts stays.

    Returns one row per row of ``docs`` (columns ``doc_id`` and ``text``; others are ignored):
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (lowercase hex of the
    normalised text). Null texts count as empty and are equal to each other. Rows repeated with
    the same id are counted singly and share one answer. An empty table gives an empty result.
    """
    digests = checkpointed(text_digests(docs))
    copied = checkpointed(merge_runs(digests, runs, fan_in, keep).where("group_size > 1"))
    return (
        digests.join(copied, list(TEXT_KEY), "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_duplicates(docs: DataFrame, runs: int = 64, fan_in: int = 8, keep: str = "largest") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    The text travels only once, on the surviving id together with its digest, so a hot text is
    no hot key. A row repeated with the same id and text is kept once.
    """
    survivors = checkpointed(
        merge_runs(text_digests(docs), runs, fan_in, keep).select(F.struct("keep_id", *TEXT_KEY).alias("_row"))
    )
    text = lower_ascii(F.col("text"))
    keyed = docs.withColumn(
        "_row",
        F.struct(
            F.col("doc_id").alias("keep_id"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("n_bytes"),
            F.xxhash64(text).alias("check"),
        ),
    )
    return keyed.join(survivors, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)
