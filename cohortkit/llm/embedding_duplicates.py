"""Near-duplicate embeddings by PCA-ordered tiled comparison.

All vectors are brought to length one and turned onto the principal axes of the whole table, so
that their leading dimensions carry the most. Blocks of vectors meet in tiles. A tile first
multiplies the leading dimensions only; the rest of a product can't exceed the product of what is
left of both lengths. Most pairs can't reach the threshold then and stop there. Those that can
get their cosine from the given vectors in double precision.

A tile returns a count of links for each vector and one link of it to its group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.components import linked_groups, whole_groups
from cohortkit.operators.components import connected_components
from cohortkit.session import checkpointed


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of lists of the same length as rows of a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of products of dimensions over a task's vectors, by number of dimensions."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
        for n in np.unique(lengths):
            rows = _unit(_matrix(batch.column("vector").filter(pa.array(lengths == n))))
            sums[n] = sums.get(n, 0) + rows.T @ rows
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([m.ravel() for m in sums.values()], pa.list_(pa.float64()))], ["dims", "products"]
    )


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for n, products in zip(batch.column("dims").to_pylist(), batch.column("products")):
            sums[n] = sums.get(n, 0) + products.values.to_numpy()
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["dims", "products"]
    )


def principal_axes(vectors: DataFrame, gather: int = 16) -> dict[int, np.ndarray]:
    """The principal axes, strongest first, of the vectors of each length that occurs.

    Every vector counts. At most ``gather`` sums of squares of the length reach the driver.
    """
    schema = "dims int, products array<double>"
    parts = vectors.select("vector").mapInArrow(_moments, schema).repartition(gather).mapInArrow(_summed, schema).collect()
    total: dict[int, np.ndarray] = {}
    for part in parts:
        total[part.dims] = total.get(part.dims, 0) + np.array(part.products).reshape(part.dims, part.dims)
    return {n: np.linalg.eigh(m)[1][:, ::-1] for n, m in total.items()}


def _bounded(turned: np.ndarray, leading: int) -> np.ndarray:
    """Leading dimensions and the length of the rest: their products bound the cosine from above."""
    return np.column_stack([turned[:, :leading], np.linalg.norm(turned[:, leading:], axis=1)]).astype(np.float32)


def similar_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float, leading: int, step: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers ``i``, ``j`` of all pairs of unit rows of ``a`` and ``b`` with at least ``threshold`` cosine."""
    turned_a, turned_b = a @ axes, b @ axes
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    bound_b = _bounded(turned_b, leading).T.copy()
    for at in range(0, len(a), step):
        i, j = np.nonzero(_bounded(turned_a[at : at + step], leading) @ bound_b >= np.float32(threshold - 1e-5))
        i += at
        for k in range(0, len(i), 1 << 16):
            x, y = i[k : k + (1 << 16)], j[k : k + (1 << 16)]
            near = np.einsum("ij,ij->i", a[x], b[y]) >= threshold
            found_a.append(x[near])
            found_b.append(y[near])
    return np.concatenate(found_a), np.concatenate(found_b)


def _compare_tiles(axes: dict[int, np.ndarray], threshold: float, leading: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "tile"):
            for at, end in zip(bounds, bounds[1:]):
                tile = table.slice(at, end - at)
                rows = _unit(_matrix(tile["vector"]))
                left, right = (np.flatnonzero(tile[side].to_numpy(zero_copy_only=False)) for side in ("left", "right"))
                nodes, copies = tile["node"].to_numpy(), tile["copies"].to_numpy()
                i, j = similar_pairs(rows[left], rows[right], axes[rows.shape[1]], threshold, leading)
                i, j = left[i], right[j]
                own = len(left) == len(tile) == len(right)
                i, j = (i[i < j], j[i < j]) if own else (i, j)
                links = np.bincount(i, copies[j], len(tile)) + np.bincount(j, copies[i], len(tile))
                group = linked_groups(i, j, len(tile))
                some = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[some]), pa.array(links[some].astype(np.int64)), pa.array(nodes[group][some])], ["node", "links", "other"]
                )

    return run


def embedding_duplicate_groups(
    vectors: DataFrame, threshold: float = 0.9, leading: int = 16, block: int = 2048
) -> DataFrame:
    """The links and the group of each vector of ``vectors`` (columns ``vec_id`` and ``embedding``).

    Two vectors are linked when their cosine is at least ``threshold``. Returns one row per row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id reachable
    over links, itself included) and ``kept`` (whether that is the vector itself). Vectors that are
    null, empty or zero, or hold a null or non-finite number, are linked with nothing, and so are
    those of different lengths. Equal vectors are compared as one and counted singly. Other columns
    are ignored, and an empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = finite & F.exists("embedding", lambda x: x != 0)
    given = checkpointed(vectors.select("vec_id", F.when(valid, F.col("embedding")).alias("vector")))
    distinct = checkpointed(
        given.where("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("dims", F.size("vector"))
    )
    axes = principal_axes(distinct)
    blocks = {n: -(-rows // block) for n, rows in distinct.groupBy("dims").count().collect()}
    n_blocks = F.lit(1)
    for dims, n in blocks.items():
        n_blocks = F.when(F.col("dims") == dims, n).otherwise(n_blocks)
    tiles = (
        distinct.withColumn("blocks", n_blocks)
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
        .select(
            "node", "copies", "vector",
            (F.col("own") <= F.col("other")).alias("left"),
            (F.col("own") >= F.col("other")).alias("right"),
            F.xxhash64("dims", F.least("own", "other"), F.greatest("own", "other")).alias("tile"),
        )
    )
    links = checkpointed(
        tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(_compare_tiles(axes, threshold, leading), "node long, links long, other long")
    )
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    found = (
        distinct.select("node", "vector", "copies")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return (
        given.join(checkpointed(found), "vector", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
