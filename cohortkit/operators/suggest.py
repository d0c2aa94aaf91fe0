"""Dictionary entries that unknown values may be misspellings of.

Values and entries are indexed by what is left of them when up to ``edits`` letters are taken out. Two
words at most that many edits apart share such a remainder, so they meet in an equi-join, and no
pair without one is ever compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.events import DEFAULT_BROADCAST_ROWS


def _remainders(word: str, edits: int) -> Column:
    """``word`` and all that is left of it without up to ``edits`` of its letters."""

    def shorter(text: Column) -> Column:
        at = F.filter(F.sequence(F.lit(0), F.length(text)), lambda i: i < F.length(text))
        return F.transform(at, lambda i: F.concat(F.substring(text, F.lit(1), i), F.substring(text, i + 2, F.length(text))))

    level = found = F.array(F.col(word))
    for _ in range(edits):
        level = F.array_distinct(F.flatten(F.transform(level, shorter)))
        found = F.array_union(found, level)
    return found


def suggest_entries(values: DataFrame, entries: DataFrame, edits: int = 2) -> DataFrame:
    """The nearest ``entry`` to each distinct ``value``, all of them on ties.

    ``values`` has ``value`` and any further columns, which stay; ``entries`` has ``entry``. An entry counts if at
    most ``edits`` inserted, deleted or replaced letters part it from the value, and fewer than it has
    letters. Values that are entries are left out; those near none have one row with null ``suggestion``
    and ``distance``. Null values are left out.
    """
    known = entries.where(F.col("entry").isNotNull()).select("entry").distinct()
    size = known.agg(F.count("*"), F.max(F.length("entry"))).first()
    unknown = values.where(F.col("value").isNotNull()).join(known, F.col("value") == F.col("entry"), "left_anti")
    # Longer values are too far from every entry; a note of many words would have countless remainders.
    near_size = unknown.where(F.length("value") <= (size[1] or 0) + edits).select("value").distinct()
    index = known.select("entry", F.explode(_remainders("entry", edits)).alias("_part"))
    if size[0] * (size[1] or 0) ** edits <= DEFAULT_BROADCAST_ROWS:
        index = F.broadcast(index)
    met = near_size.select("value", F.explode(_remainders("value", edits)).alias("_part")).join(index, "_part").select("value", "entry").distinct()
    measured = met.withColumn("distance", F.levenshtein("value", "entry")).where((F.col("distance") <= edits) & (F.col("distance") < F.length("entry")))
    nearest = measured.groupBy("value", "distance").agg(F.collect_set("entry").alias("_entries")).groupBy("value").agg(
        F.min_by(F.struct("distance", "_entries"), "distance").alias("_best")
    )
    return unknown.join(nearest, "value", "left").select(
        *values.columns, F.explode_outer("_best._entries").alias("suggestion"), F.col("_best.distance").alias("distance")
    )
