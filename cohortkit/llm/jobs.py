"""Corpus jobs: each reads a table from a folder of Parquet tables and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import embedding_duplicates as embeddings
from cohortkit.llm import exact_duplicates as exact
from cohortkit.llm import language_profiles as languages
from cohortkit.llm import mixing, packing, page_text, phrases, repeated_passages, token_counts, toxicity
from cohortkit.llm import near_duplicates as near


def tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix that weighs the sources 5, 2, 1, repeating."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the last document with the same text, which stays."""
    return exact.duplicate_groups(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its group of texts that share 80% of their two-word shingles."""
    return near.near_duplicate_groups(_table(spark, folder, "documents"), width=2)


def embedding_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector, its links at a cosine of 0.9 or more and the group they make."""
    return embeddings.embedding_duplicate_groups(_table(spark, folder, "embeddings"))


def _fold(folds: int) -> Column:
    """The fold of a document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the three folds that are not held out."""
    docs = _table(spark, folder, "documents")
    prototypes = languages.fit(docs.where(_fold(4) != 2))
    texts = docs.select("doc_id", "text", (_fold(4) == 2).alias("held_out"))
    return languages.with_language(texts, prototypes).select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scorer(docs: DataFrame, labels: DataFrame) -> toxicity.Scorer:
    """A scorer learned from the labelled documents of the two folds that are not held out."""
    marked = labels.where(_fold(3) != 1).select("doc_id", "toxic")
    return toxicity.fit(docs, docs.select("doc_id", "text").join(marked, "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document; from 0.7 on it is predicted to be toxic."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.with_score(docs, toxicity_scorer(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.with_main_text(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of each document under a unigram vocabulary of 32,000 pieces."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return token_counts.with_token_count(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "source", "n_tokens")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that stand elsewhere too."""
    cut = repeated_passages.without_repeats(_table(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrases.collocations(_table(spark, folder, "documents"))
