"""Which keys of a large table belong together: links by shared items, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import checkpointed


def keys_sharing_two(rows: DataFrame, key: str, item: str, few: int = 64) -> DataFrame:
    """Links ``a``, ``b`` that join all keys with at least two items in common.

    ``rows`` holds keys (whole numbers) and their items; repeats and nulls don't count. A key with
    up to ``few`` items that others have too is posted under each pair of them, and all keys of a
    pair are linked with its smallest: a thousand copies give a thousand links, not their pairs.
    The items of the few longer keys are looked up among all others instead, and matches counted.
    """
    given = checkpointed(rows.select(F.col(key).alias("key"), F.col(item).alias("item")).dropna().distinct())
    shared = given.join(given.groupBy("item").agg(F.count("*").alias("_n")).where("_n > 1").select("item"), "item")
    sizes = shared.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    sized = checkpointed(shared.join(sizes, "key").select("key", "item", "size"))

    lists = sized.where(F.col("size") <= few).groupBy("key").agg(F.array_sort(F.collect_list("item")).alias("items"))
    earlier = F.transform("items", lambda x, i: F.transform(F.slice("items", F.lit(1), i), lambda y: F.struct(y.alias("x"), x.alias("y"))))
    pairs = lists.select("key", F.explode(F.flatten(earlier)).alias("pair"))
    firsts = pairs.groupBy("pair").agg(F.min("key").alias("first"), F.count("*").alias("_n")).where("_n > 1")
    by_pair = pairs.join(firsts, "pair").select(F.col("key").alias("a"), F.col("first").alias("b"))

    long = sized.where(F.col("size") > few).select(F.col("key").alias("a"), "item")
    looked_up = long.join(sized.select(F.col("key").alias("b"), "item"), "item").where("a <> b")
    return by_pair.union(looked_up.groupBy("a", "b").agg(F.count("*").alias("_n")).where("_n > 1").select("a", "b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for each node of ``edges``.

    ``edges`` has two long columns, ``a`` and ``b``. Alternates the two star operations of
    Kiveris et al. (Connected Components in MapReduce and Beyond): every node hands its larger,
    then its smaller, neighbours to the smallest node it knows, until nothing changes. Rows stay
    as many as edges, and each round is stored, so a lost executor costs one round at most.
    """
    edges = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, F.col("b") > F.col("a"))
        edges = checkpointed(_star(large, F.lit(True)))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _star(edges: DataFrame, moved) -> DataFrame:
    """Links the neighbours ``b`` of each ``a`` that are ``moved``, and ``a``, to the smallest of them all."""
    smallest = checkpointed(edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
    handed = edges.where(moved).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (
        handed.union(smallest.select("a", F.col("m").alias("b")))
        .where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
