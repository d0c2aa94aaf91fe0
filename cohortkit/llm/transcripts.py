"""Roles in chat transcripts by a hidden Markov model, and their canonical rendering.

A transcript is plain text in which speakers are marked in many ways: ``User: ...``,
``### Assistant``, ``<bot>``, ``[10:32] Mia - ...`` or not at all. Each line is observed through
its speaker marker and a few features of its text; behind the lines run the roles system, user
and assistant, each either opening a turn or carrying it on. Viterbi finds the likeliest run of
roles, and turns are rendered in one form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import in_small_batches

ROLES = ("system", "user", "assistant")
#: Names that speakers of each role go by.
ALIASES = {
    "system": "system instruction instructions context sys",
    "user": "user human customer client me question you q prompt",
    "assistant": "assistant bot ai agent model answer response a support helper",
}
#: Aliases that also introduce parts of an ordinary text.
LOOSE = set("instruction instructions context me question you q prompt model answer response a support helper".split())
#: Words that introduce parts of a text and are nobody's name.
LABELS = set("note notes example examples tip hint warning important summary step result source ps edit update".split())
_ROLE_OF = {name: role for role, names in ALIASES.items() for name in names.split()}
MARKER = re.compile(
    r"^\s*(?:\[[\d:. apm-]+\]\s*|\(?\d{1,2}:\d\d\)?\s*)?"
    r"(?:#{1,4}\s*(?P<a>[^\W\d_]+)\s*:?\s*$"
    r"|<\|?(?P<b>[^\W\d_]+)\|?>\s*:?"
    r"|\*\*(?P<c>[^\W\d_]+)\s*:?\*\*\s*:?"
    r"|(?P<d>[^\W\d_]+(?: \d+)?)(?:\s*[:>]|\s+-)(?=\s|$))\s*",
)
#: States: a role opening a turn, then the same roles carrying one on.
N_STATES = 2 * len(ROLES)
FORMAT = "<|{role}|>\n{text}\n<|end|>"


def read_line(line: str) -> tuple[str, str, tuple[str, ...]]:
    """``(name, text, features)`` of a line: its marker's name in lower case, or empty."""
    found = MARKER.match(line)
    name = next((g for g in found.groups() if g), "").lower() if found else ""
    text = line[found.end() :] if found else line
    words = text.count(" ") + 1 if text.strip() else 0
    marker = _ROLE_OF.get(name.split(" ")[0], "name") if name else "none"
    return name, text, (f"marker {marker}", f"words {sum(words > n for n in (0, 8, 25, 60))}", f"asks {text.rstrip().endswith('?')}")


def speakers(names: list[str], opening: str) -> tuple[set[str], set[str]]:
    """Which of the ``names`` before a colon or dash speak: surely, and perhaps.

    ``opening`` is the name on the first line, if any. A role's plain name always speaks. Any other word
    may just introduce a part of a text, as ``Note:`` and ``Answer:`` do. Looser aliases speak if they open the
    transcript, or answer one that does. Personal names speak where a role has no plain name: surely if
    they come back, and perhaps if the transcript opens with one and has three at most.
    """
    known = {n: _ROLE_OF[n.split(" ")[0]] for n in names if n.split(" ")[0] in _ROLE_OF}
    sure = {n for n in known if n.split(" ")[0] not in LOOSE}
    roles = {known[n] for n in sure}
    if opening in known:
        sure |= {opening} | {n for n in known if not roles & {"user", "assistant"}}
    if {"user", "assistant"} <= roles or not opening:
        return sure, set()
    personal = [n for n in names if n not in known and n not in LABELS and not n[-1].isdigit()]
    again = {n for n in personal if personal.count(n) > 1}
    return sure | again, set(personal) - again if opening in {*sure, *personal} and len(set(personal)) <= 3 else set()


def read_lines(lines: list[str]) -> list[tuple[str, str, tuple[str, ...]]]:
    """All lines of a transcript. A word that marks no speaker stays part of its line, as does a doubtful name."""
    found = [read_line(line) for line in lines]
    opening = next((name for line, (name, _, _) in zip(lines, found) if line.strip()), "")
    sure, perhaps = speakers([name for name, _, _ in found if name], opening)
    read = []
    for line, (name, text, features) in zip(lines, found):
        if name and name not in sure:
            name, text, features = (name, line, features) if name in perhaps else ("", line, ("marker none", *features[1:]))
        read.append((name, text, features))
    if any(name for name, _, _ in read):
        return read
    # That no line has a marker is a feature of its own.
    return [(name, text, ("marker missing", *features[1:])) for name, text, features in read]


@dataclass
class RoleModel:
    """Log probabilities: of the first state, of each next state, and of features by state."""

    first: np.ndarray
    steps: np.ndarray
    seen: dict[str, np.ndarray]

    def states(self, lines: list[tuple[str, str, tuple[str, ...]]]) -> list[int]:
        """The likeliest states. A name without a known role keeps the role it was last given."""
        unseen, held = np.zeros(N_STATES), {}
        score, back = self.first.copy(), []
        for i, (name, _, features) in enumerate(lines):
            ways = score[:, None] + self.steps if i else np.diag(score) + np.where(np.eye(N_STATES, dtype=bool), 0, -np.inf)
            back.append(ways.argmax(0))
            score = ways.max(0) + sum(self.seen.get(f, unseen) for f in features)
            if name and name not in _ROLE_OF:
                if name in held:
                    score[held[name]] += 4
                else:
                    held[name] = int(score[: len(ROLES)].argmax())
        found = [int(score.argmax())]
        for step in reversed(back[1:]):
            found.append(int(step[found[-1]]))
        return found[::-1]


def fit(transcripts: list[list[tuple[str, str]]]) -> RoleModel:
    """A model counted from labelled transcripts: lists of ``(role, line)``.

    A line opens a turn if its role differs from the last line's or it has a marker.
    """
    first, steps = np.full(N_STATES, 0.5), np.full((N_STATES, N_STATES), 0.05)
    seen: dict[str, np.ndarray] = {}
    total = np.zeros(N_STATES)
    first[len(ROLES) :] = 1e-6
    steps[:, : len(ROLES)] = 2.0  # a marked speaker may follow any other
    for role in range(len(ROLES)):  # only an open turn can be carried on
        for other in range(len(ROLES)):
            if role != other:
                steps[[role, role + len(ROLES)], other + len(ROLES)] = 1e-9
    for lines in transcripts:
        last = None
        for (role, _), (name, _, features) in zip(lines, read_lines([line for _, line in lines])):
            opens = last is None or bool(name) or ROLES[last % len(ROLES)] != role
            state = ROLES.index(role) + (0 if opens else len(ROLES))
            if last is None:
                first[state] += 1
            else:
                steps[last, state] += 1
            total[state] += 1
            for f in features:
                seen.setdefault(f, np.zeros(N_STATES))[state] += 1
            last = state
    return RoleModel(np.log(first / first.sum()), np.log(steps / steps.sum(1, keepdims=True)), {f: _rates(f, c, total) for f, c in seen.items()})


def _rates(feature: str, counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Log rate of a feature by state, as if each of its six or fewer values had been seen a little more."""
    extra = 0.02 if feature.startswith("marker") else 5.0
    return np.log((counts + extra) / (total + 6 * extra))


def _example(style: str, turns: str, lines: int) -> list[tuple[str, str]]:
    """A made-up labelled transcript: ``turns`` has a letter for each turn's role."""
    found = []
    for i, letter in enumerate(turns):
        role = {"s": "system", "u": "user", "a": "assistant"}[letter]
        names = {"known": role, "alias": ALIASES[role].split()[i % 3 + 1], "name": {"s": "Admin", "u": "Mia", "a": "Robin"}[letter]}
        text = {"s": "Be brief and kind.", "u": ("Could you tell me more about this?", "Write a letter to my friend. " * (1 + i))[i // 2 % 2], "a": "Here is " + "a longer explanation of it " * (2 + i % 4)}[letter]
        found.append((role, f"{names[style]}: {text}" if style in names else text))
        found += [(role, "And one more line of text.")] * ((i + lines) % 3)
    return found


def default_model() -> RoleModel:
    """The model counted from transcripts with known, alternative, personal and missing names."""
    turns = ("ua", "uaua", "suaua", "uauau", "sua", "uauauaua")
    return fit([_example(style, t, n) for style, times in (("known", 3), ("alias", 3), ("name", 2), ("bare", 1)) for t in turns for n in range(times)])


def parse(transcript: str, model: RoleModel) -> list[tuple[str, str]]:
    """The turns of a transcript as ``(role, text)``; lines of a turn stay lines."""
    lines = read_lines(transcript.splitlines())
    turns: list[tuple[str, list[str]]] = []
    for state, (_, text, _) in zip(model.states(lines) if lines else (), lines):
        role = ROLES[state % len(ROLES)]
        if state < len(ROLES) or not turns:
            turns.append((role, []))
        turns[-1][1].append(text)
    return [(role, "\n".join(text).strip()) for role, text in turns if any(t.strip() for t in text)]


def with_turns(transcripts: DataFrame, model: RoleModel | None = None) -> DataFrame:
    """``transcripts`` (column ``transcript``) with the recovered ``roles`` and the ``rendered`` chat.

    ``roles`` has one entry a turn. A null, empty or blank transcript has no turn and renders as
    an empty text. Whole transcripts are read, whatever their length.
    """
    model = model or default_model()

    @F.pandas_udf("roles array<string>, rendered string")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [parse(t or "", model) for t in batch]
            yield pd.DataFrame({
                "roles": pd.Series([[role for role, _ in t] for t in turns], dtype=object),
                "rendered": pd.Series(["\n".join(FORMAT.format(role=r, text=x) for r, x in t) for t in turns], dtype=object),
            })

    others = [c for c in transcripts.columns if c not in ("roles", "rendered")]
    return in_small_batches(transcripts).withColumn("_chat", read("transcript")).select(*others, "_chat.roles", "_chat.rendered")
