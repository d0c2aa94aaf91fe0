"""Links between keys, and fields that single out a subject, against plain loops over made-up rows."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from cohortkit.operators.components import connected_components, keys_sharing_two


@pytest.mark.parametrize("few", [2, 64])
def test_keys_with_two_items_in_common_are_linked(spark, few):
    rng = random.Random(3)
    items = {k: {rng.randrange(60) for _ in range(rng.choice([1, 2, 3, 9]))} for k in range(40)}
    items |= {40 + k: {100, 101, 102} for k in range(5)} | {50: {100, 200}}
    rows = [(k, i) for k, own in items.items() for i in own for _ in range(2)] + [(1, None), (None, 100), (None, 101)]
    group = {k: k for k in items}
    for _ in items:
        for a, b in combinations(items, 2):
            if len(items[a] & items[b]) > 1:
                group[a] = group[b] = min(group[a], group[b])
    links = keys_sharing_two(spark.createDataFrame(rows, "k long, i long"), "k", "i", few)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {k: g for k, g in group.items() if list(group.values()).count(g) > 1}
