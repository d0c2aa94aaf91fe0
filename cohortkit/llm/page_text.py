"""Main text of web pages by a linear-chain conditional random field.

A page is read as the sequence of its leaf blocks: stretches of text between block-level tags.
Each block is described by the tags, classes and ids it stands in and by the look of its text.
The field weighs these features and how labels follow each other, learned from labelled pages;
Viterbi then finds the best labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import in_small_batches
from cohortkit.llm.page_examples import labelled_pages

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(script|style|noscript|template|iframe|textarea|select|svg|object)(?![^\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/a-z][^>]*>",
    re.S | re.I,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.I)
NAME_WORD = re.compile(r"[a-z]+")
LENGTHS = (2, 5, 10, 20, 40, 80)
#: Elements whose names describe the state of the whole page.
WHOLE_PAGE = frozenset(("html", "body"))
#: Elements that hold a text of their own. Names outside them say little about what is inside.
WHOLE_TEXT = frozenset(("article", "main"))


def leaf_blocks(page: str) -> Iterator[tuple[int, str, frozenset[str]]]:
    """``(position, text, features)`` of each leaf block that has text, in page order."""
    stack: list[tuple[str, frozenset[str]]] = []
    parts: list[str] = []
    begin, at, linked = 0, 0, 0
    in_link = False

    def block() -> Iterator[tuple[int, str, frozenset[str]]]:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            around = stack[-1][1] if stack else frozenset()
            yield begin, text, around | _look(text, linked, stack[-1][0] if stack else "")

    for tag in TAG.finditer(page):
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        if name == "br":
            parts.append(" ")
        if not name or name in INLINE or name == "br":
            continue
        yield from block()
        parts, begin, linked = [], tag.start(), 0
        if tag[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in VOID:
            if stack and stack[-1][0] == "p":
                stack.pop()
            names = [] if name in WHOLE_PAGE else NAMES.findall(tag[4])
            own = {f"in {name}"} | {f"named {w}" for n in names for w in NAME_WORD.findall(n.lower())}
            around = stack[-1][1] if stack else frozenset()
            if name in WHOLE_TEXT:
                around = frozenset(f.replace("named ", "around ", 1) for f in around)
            stack.append((name, around | own))
    if at < len(page):
        parts.append(page[at:])
    yield from block()


def _look(text: str, linked: int, tag: str) -> frozenset[str]:
    words = text.count(" ") + 1
    return frozenset((
        "any",
        f"tag {tag}",
        f"words {sum(words > n for n in LENGTHS)}",
        f"links {min(4, 5 * linked // max(1, len(text)))}",
        f"ends {text[-1] in '.!?:;'}",
        f"copyright {'©' in text}",
    ))


@dataclass
class ChainModel:
    """Weights of features for main text, and of the change between labels (0 other, 1 main)."""

    weights: dict[str, float]
    steps: np.ndarray

    def labels(self, blocks: list[frozenset[str]]) -> list[int]:
        """The best labelling of a page by Viterbi."""
        get, ((oo, om), (mo, mm)) = self.weights.get, self.steps.tolist()
        other, main, back = 0.0, 0.0, []
        for features in blocks:
            gain = sum(get(f, 0.0) for f in features)
            back.append((main + mo > other + oo, main + mm > other + om))
            other, main = max(other + oo, main + mo), max(other + om, main + mm) + gain
        found, label = [], int(main > other)
        for step in reversed(back):
            found.append(label)
            label = int(step[label])
        return found[::-1]


def fit(pages: list[list[tuple[str, bool]]], passes: int = 12, rate: float = 0.3, decay: float = 1e-4) -> ChainModel:
    """A model that makes labelled ``pages`` likely, by stochastic gradient ascent.

    A page is a list of pieces of HTML, each with whether its text is main text. The expected
    labels come from the forward and backward sums over all labellings.
    """
    examples = []
    for pieces in pages:
        starts = np.cumsum([0] + [len(h) for h, _ in pieces])
        found = list(leaf_blocks("".join(h for h, _ in pieces)))
        truth = [int(pieces[int(np.searchsorted(starts, at, "right")) - 1][1]) for at, _, _ in found]
        examples.append(([f for _, _, f in found], truth))
    names = sorted({f for blocks, _ in examples for b in blocks for f in b})
    number = {f: i for i, f in enumerate(names)}
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    rows = [([np.array([number[f] for f in b]) for b in blocks], np.array(truth)) for blocks, truth in examples if blocks]
    for turn in range(passes):
        size = rate / (1 + turn)
        for blocks, truth in rows:
            n = len(blocks)
            score = np.zeros((n, 2))
            score[:, 1] = [weights[b].sum() for b in blocks]
            forward, backward = score.copy(), np.zeros((n, 2))
            for i in range(1, n):
                forward[i] += np.logaddexp(forward[i - 1, 0] + steps[0], forward[i - 1, 1] + steps[1])
            for i in range(n - 2, -1, -1):
                ahead = score[i + 1] + backward[i + 1]
                backward[i] = np.logaddexp(steps[:, 0] + ahead[0], steps[:, 1] + ahead[1])
            total = np.logaddexp(*forward[-1])
            wrong = truth - np.exp(forward[:, 1] + backward[:, 1] - total)
            for b, w in zip(blocks, wrong):
                weights[b] += size * w
            pairs = np.exp(forward[:-1, :, None] + steps + (score + backward)[1:, None, :] - total).sum(0)
            np.subtract.at(pairs, (truth[:-1], truth[1:]), 1)
            steps -= size * pairs
            weights *= 1 - decay
    return ChainModel(dict(zip(names, weights.tolist())), steps)


@lru_cache(maxsize=1)
def default_model() -> ChainModel:
    """The model learned from the labelled pages of this library."""
    return fit(labelled_pages())


def main_text(page: str, model: ChainModel) -> str:
    """The main text of a page, its blocks joined by a space; empty if there is none."""
    blocks = list(leaf_blocks(page))
    return " ".join(text for (_, text, _), main in zip(blocks, model.labels([f for _, _, f in blocks])) if main)


def with_main_text(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """``pages`` (column ``html``) with ``text``, the main text, and ``n_chars``, its length.

    A null or empty page has an empty text. Whole pages are read, whatever their length; unclosed
    tags, comments and scripts are read as browsers do, to the end of what holds them.
    """
    model = model or default_model()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page or "", model) for page in batch], dtype=object)

    others = [c for c in pages.columns if c not in ("text", "n_chars")]
    return in_small_batches(pages).withColumn("_text", extract("html")).select(*others, F.col("_text").alias("text"), F.length("_text").cast("long").alias("n_chars"))
