"""Snapshot comparison and spelling suggestions against plain searches over small made-up rows."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from cohortkit.operators.suggest import suggest_entries

ROW = "id long, site string, visits array<struct<day:int,grade:int>>, note string"


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_a_plain_search(spark):
    rng = random.Random(8)
    entries = ["".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(25)]
    values = {"".join(rng.choices("abéx", k=rng.randint(0, 8))) for _ in range(150)} | {"a" * 500, entries[0], None}
    want = set()
    for value in values - {None, *entries}:
        near = {e: _edits(value, e) for e in entries if _edits(value, e) <= 2 and _edits(value, e) < len(e)}
        best = min(near.values(), default=None)
        want |= {(value, e, d) for e, d in near.items() if d == best} or {(value, None, None)}
    frame = spark.createDataFrame([(v,) for v in values], "value string")
    listed = spark.createDataFrame([*((e,) for e in entries), (None,)], "entry string")
    assert {tuple(r) for r in suggest_entries(frame, listed).collect()} == want
    assert {tuple(r)[1:] for r in suggest_entries(frame, listed.limit(0)).collect()} == {(None, None)}
