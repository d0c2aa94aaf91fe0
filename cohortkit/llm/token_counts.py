"""Token counts under a unigram vocabulary, shared along a trie.

The distinct words of many texts overlap in their beginnings. Taken in order, they walk a trie
depth first: the best score and token count of each prefix is computed once, when the walk first
reaches it, and stays on the path for every word below. Each word's final count is stored, and a
text's count is the sum over its words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import in_small_batches

#: Stands for a space in the vocabulary, and for the beginning of a text.
SPACE = "▁"
#: Words with the spaces before them, and other white space. No piece reaches over their ends.
PARTS = re.compile(f"{SPACE}*[^{SPACE}\\n\\t]+|{SPACE}+|\\n+|\\t+")
#: Log probability of a byte of a character that no piece covers.
UNKNOWN = -20.0


@lru_cache(maxsize=2)
def piece_scores(model_file: str) -> dict[str, float]:
    """Log probability of each piece of a SentencePiece vocabulary.

    Vocabularies built by merging hold ranks instead of probabilities; those count by Zipf's law,
    in inverse proportion to the rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    normal = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in normal}
    if min(scores.values()) < -100:
        total = sum(1 / (1 - s) for s in scores.values())
        scores = {piece: -math.log((1 - s) * total) for piece, s in scores.items()}
    return scores


def with_endings(scores: dict[str, float]) -> dict[str, float]:
    """The scores of pieces and, at minus infinity, every other ending of a piece.

    Looking back from a place in a word, no longer piece ends there once an ending is missing.
    """
    return dict.fromkeys((piece[i:] for piece in scores for i in range(1, len(piece))), -math.inf) | scores


def count_tokens(words: Iterable[str], endings: dict[str, float]) -> dict[str, int]:
    """Tokens in the likeliest segmentation of each word; of equal ones the shortest counts."""
    counts: dict[str, int] = {}
    before, best = "", [(0.0, 0)]
    for word in sorted(words):
        del best[len(commonprefix((before, word))) + 1 :]
        for end in range(len(best), len(word) + 1):
            score, tokens = best[end - 1]
            char = word[end - 1]
            bytes_ = 1 if char < "\x80" else len(char.encode("utf-8", "replace"))
            top = (score + UNKNOWN * bytes_, tokens - bytes_)
            for begin in range(end - 1, -1, -1):
                gain = endings.get(word[begin:end])
                if gain is None:
                    break
                score, tokens = best[begin]
                if (score + gain, tokens - 1) > top:
                    top = (score + gain, tokens - 1)
            best.append(top)
        counts[word] = -best[-1][1]
        before = word
    return counts


def with_token_count(docs: DataFrame, model_file: str, name: str = "n_tokens", remember: int = 200_000) -> DataFrame:
    """``docs`` with the number of tokens of each whole ``text``.

    White space counts as the vocabulary has it: runs of spaces are pieces, and a line break or
    tab is a token of its own. Null and empty texts have none. A task remembers the counts of at
    most about ``remember`` distinct words at a time.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        endings = with_endings(piece_scores(model_file))
        known: dict[str, int] = {}
        for batch in batches:
            texts = [Counter(PARTS.findall(SPACE + t.replace(" ", SPACE))) if t else {} for t in batch]
            if len(known) > remember:
                known = {}
            known.update(count_tokens({w for words in texts for w in words if w not in known}, endings))
            yield pd.Series([sum(known[w] * n for w, n in words.items()) for words in texts], dtype="int64")

    return in_small_batches(docs).withColumn(name, count(F.col("text").cast("string")))
