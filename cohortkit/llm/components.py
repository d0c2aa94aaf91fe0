"""Groups of rows streamed through Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from batches sorted by ``key``, with the bounds of the groups.

    Group ``i`` of a table is made of the rows from ``bounds[i]`` up to ``bounds[i + 1]``.
    """
    held: list[pa.RecordBatch] = []

    def flushed(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table[key].to_numpy()
        return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last or held[-1].column(key)[0].as_py() != keys[0]):
            yield flushed([*held, batch.slice(0, last)] if last else held)
            held = []
        elif last:
            yield flushed([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield flushed(held)


def linked_groups(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` items, the smallest item that the links ``a[i]``-``b[i]`` join it with."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
