"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words. A document of a source with target ``t`` and size
``s`` is taken ``t / s`` times: the whole part always, the fraction by dependent rounding. Two
documents meet, and words move from one to the other at random, without changing their sum or
either's expectation, until one of them is wholly in or out; the other carries on. So the words
taken from a source miss its target by at most half a document, the last one, which is rounded.

The meetings form a reduction tree: bounded blocks of documents are folded in parallel, each
leaves one undecided document, and the leftovers meet in the next level. Only DataFrame
functions are used. Chance comes from hashes of the ids, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` (words). Rows sharing id and source are one document."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", words.alias("size")).groupBy("doc_id", "source").agg(F.sum("size").alias("size"))


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of each source.

    Sources in code-point order (null last) take the weights in turn, repeating. Together the
    targets are as large as all sizes. A target stops at ``most`` times its source's size, and
    the excess is shared again by weight: sources fill up in the order of size by weight, so
    running sums over that order give the common level of those that are not full.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filled_before = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.sum(name).over(filled_before), F.lit(0.0))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - before("limit")) / (F.sum("weight").over(everything) - before("weight")),
        )
        .withColumn("level", F.max(F.when(F.col("level") < F.col("fills_at"), F.col("level"))).over(everything))
        .select("source", "source_size", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit").alias("target"))
    )


def _chance(*ids: Column) -> Column:
    """A number from 0 to 1 drawn from the hash of ``ids``."""
    return F.shiftrightunsigned(F.xxhash64(*ids), 11) / F.lit(float(1 << 53))


def _meet(carried: Column, doc: Column, seed: int) -> Column:
    """Both documents after their meeting: ``done`` is decided, ``left`` carries on.

    ``words`` is what a document holds of its ``size``. With probability proportional to the room
    of the other move, the first gains all it can from the second, or loses all it can to it.
    """
    total = carried["words"] + doc["words"]
    gain = F.least(carried["size"] - carried["words"], doc["words"])
    loss = F.least(carried["words"], doc["size"] - doc["words"])
    first_gains = _chance(F.lit(seed), carried["doc_id"], doc["doc_id"]) * (gain + loss) < loss

    def item(of: Column, words: Column) -> Column:
        return F.struct(of["doc_id"].alias("doc_id"), of["size"].alias("size"), of["whole"].alias("whole"), words.alias("words"))

    def outcome(winner: Column, loser: Column) -> Column:
        full = total >= winner["size"]
        return F.struct(
            F.when(full, item(winner, winner["size"])).otherwise(item(loser, F.lit(0.0))).alias("done"),
            F.when(full, item(loser, total - winner["size"])).otherwise(item(winner, total)).alias("left"),
        )

    return F.when(first_gains, outcome(carried, doc)).otherwise(outcome(doc, carried))


def _fold(items: Column, seed: int) -> Column:
    """All items of a block met in turn: an array of the decided ones and the one ``left``."""

    def step(state: Column, doc: Column) -> Column:
        met = F.transform(F.array(_meet(state["left"], doc, seed)), lambda m: F.struct(F.concat(state["done"], F.array(m["done"])).alias("done"), m["left"].alias("left")))
        return met[0]

    start = F.struct(F.slice(items, 1, 0).alias("done"), items[0].alias("left"))
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))), start, step)


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, block: int = 64, seed: int = 17
) -> DataFrame:
    """How often each document goes into the mix.

    Returns per document ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``
    (words, repeats counted) and ``copies``. Columns other than ``doc_id``, ``text`` and ``source``
    are ignored. Documents without words (null or empty texts) add nothing and get no copy; rows
    sharing id and source are one document and are taken together. A null source is a source of
    its own. An empty table gives an empty result. ``block`` bounds how many documents meet in one
    fold on average.
    """
    sizes = checkpointed(document_sizes(docs))
    targets = checkpointed(source_targets(sizes, weights, most))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = sizes.join(F.broadcast(targets) if _is_small(targets) else targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", sizes["source"], F.col("size").cast("double").alias("size"), "source_size", "target", times.alias("times")
    )
    source = F.struct("source", "source_size", "target").alias("source")
    whole = F.floor("times").cast("double")
    items = plan.select(
        source,
        F.struct("doc_id", "size", whole.alias("whole"), ((F.col("times") - whole) * F.col("size")).alias("words")).alias("item"),
    )
    empty = items.where("item.size = 0").select("source", "item")
    open_items = items.where("item.size > 0")
    most_open = open_items.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    decided, level = [empty], 0
    while most_open > 0:
        blocks = -(-most_open // block)
        spread = F.lit(0) if blocks == 1 else F.pmod(F.xxhash64(F.lit(seed + level), "item.doc_id", "item.size"), F.lit(blocks))
        folded = checkpointed(
            open_items.groupBy("source", spread.alias("block"))
            .agg(F.array_sort(F.collect_list("item")).alias("items"))
            .select("source", _fold(F.col("items"), seed + level).alias("fold"))
        )
        decided.append(folded.select("source", F.explode("fold.done").alias("item")))
        open_items = folded.select("source", F.col("fold.left").alias("item"))
        most_open, level = (0 if blocks == 1 else blocks), level + 1
    nearest = F.when(2 * F.col("item.words") >= F.col("item.size"), F.col("item.size")).otherwise(0.0)
    last = F.col("item").withField("words", nearest)
    decided.append(open_items.select("source", last.alias("item")))
    items = decided[0]
    for part in decided[1:]:
        items = items.union(part)
    copies = (F.col("item.whole") + F.when(F.col("item.words") > 0, 1).otherwise(0)).cast("long")
    result = items.select(
        "item.doc_id", "source.source", F.col("item.size").cast("long").alias("size"), "source.source_size", "source.target", copies.alias("copies")
    )
    return _settled(checkpointed(result), most).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def _settled(mix: DataFrame, most: float) -> DataFrame:
    """``mix`` with what each source lacks or has too much made up by a few documents.

    The last document of a source is taken whole or not at all, and it may be a large one. One document
    of each order of size (from 2^k words up to twice that) stands by to be taken once more or
    once less, and the largest that bring the source nearer to its target are used.
    """
    can_add, can_drop = (F.col("copies") + 1 <= most) & (F.col("size") > 0), F.col("copies") > 0
    pick = F.struct(F.xxhash64("doc_id").alias("draw"), "doc_id", F.col("size").cast("double").alias("size"))
    orders = mix.groupBy("source", "target", F.floor(4 * F.log2(F.greatest("size", F.lit(1)))).alias("order")).agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.min(F.when(can_add, pick)).alias("more"), F.min(F.when(can_drop, pick)).alias("less")
    )
    per_source = orders.groupBy("source").agg(
        (F.max("target") - F.sum("taken")).alias("lacking"), F.sort_array(F.collect_list(F.struct("order", "more", "less")), asc=False).alias("orders")
    )

    def step(state: Column, order: Column) -> Column:
        sign = F.when(state["lacking"] > 0, 1).otherwise(-1)
        found = F.when(state["lacking"] > 0, order["more"]).otherwise(order["less"])
        nearer = F.coalesce(found["size"] < 2 * F.abs(state["lacking"]), F.lit(False))
        change = F.array(F.struct(found["doc_id"].alias("doc_id"), sign.alias("change")))
        return F.struct(
            F.when(nearer, state["lacking"] - sign * found["size"]).otherwise(state["lacking"]).alias("lacking"),
            F.when(nearer, F.concat(state["changes"], change)).otherwise(state["changes"]).alias("changes"),
        )

    doc_id = mix.schema["doc_id"].dataType.simpleString()
    start = F.struct(F.col("lacking"), F.expr(f"cast(array() AS array<struct<doc_id: {doc_id}, change: int>>)").alias("changes"))
    changes = per_source.select("source", F.explode(F.aggregate("orders", start, step)["changes"]).alias("c"))
    key = F.struct("doc_id", "source")
    changed = changes.select("c.doc_id", "source", "c.change").select(key.alias("_key"), "change")
    return mix.withColumn("_key", key).join(changed, "_key", "left").withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0))).drop("_key", "change")


def _is_small(targets: DataFrame, rows: int = 10_000) -> bool:
    """Whether the table of sources may be sent to every executor: at most ``rows`` rows."""
    return targets.limit(rows + 1).count() <= rows


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs``, each repeated as often as ``mix`` says, with the columns of ``docs``."""
    chosen = mix.where("copies > 0").select(F.struct("doc_id", "source").alias("_key"), F.col("copies").cast("int").alias("_copies"))
    return (
        docs.withColumn("_key", F.struct("doc_id", "source"))
        .join(chosen, "_key")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
        .select(*docs.columns)
    )
