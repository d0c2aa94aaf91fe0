"""Summary statistics as DataFrame aggregates.

Exact quantiles are computed from counts per distinct value. These are added up per narrow range
of values first, which shows the ranges that hold the wanted ranks; only the values in those are
sorted. So no task holds all values of a group, even if each occurs once. Interpolation is at rank ``1 + (m - 1) p`` among the ``m`` sorted
non-null values (Hyndman and Fan's type 7).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = {"median": 0.5, "q1": 0.25, "q3": 0.75}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _value_range(v: Column) -> Column:
    """Number of the narrow range that ``v`` lies in, ascending with ``v``: 4096 between a number and its double.

    Log2 of doubles lies within 1100 of 0, so there are at most 18 million ranges whatever the data.
    """
    steps = F.floor((F.log2(F.abs(v)) + 1100) * 4096)
    return F.when(F.isnan(v), F.lit(2**63 - 1)).when(v > 0, steps).when(v < 0, -steps).when(v == 0, F.lit(0)).cast("long")


def exact_quantiles(
    df: DataFrame,
    col: str,
    probs: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
    count_as: str | None = None,
    extremes: bool = False,
    all_groups: bool = False,
) -> DataFrame:
    """Exact, linearly interpolated quantiles of non-null ``col``, overall or per group.

    Returns ``by`` columns plus one double column per entry of ``probs``, the number of
    non-null values as ``count_as`` when given, and ``max`` and ``min`` when ``extremes``.
    Overall, an empty input gives one row of nulls; per group, only groups with values appear, or all with ``all_groups``.
    """
    by = list(by)
    counts = (
        (df if all_groups else df.where(F.col(col).isNotNull()))
        .groupBy(*by, F.col(col).cast("double").alias("_q_v"))
        .agg(F.count(col).alias("_q_n"))
        .withColumn("_q_range", _value_range(F.col("_q_v")))
    )
    w_cum = Window.partitionBy(*by).orderBy("_q_range").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*by)
    ranges = (
        counts.groupBy(*by, "_q_range")
        .agg(F.sum("_q_n").alias("_q_n"), F.max("_q_v").alias("_q_max"), F.min("_q_v").alias("_q_min"))
        .withColumns({"_q_to": F.sum("_q_n").over(w_cum), "_q_m": F.sum("_q_n").over(w_all)})
        .withColumns({"_q_max": F.max("_q_max").over(w_all), "_q_min": F.min("_q_min").over(w_all)})
        .withColumn("_q_from", F.col("_q_to") - F.col("_q_n"))
    )
    wanted = F.col("_q_m") == 0
    for p in probs.values():
        h = F.lit(1.0) + (F.col("_q_m") - 1) * F.lit(float(p))
        for rank in (F.floor(h), F.ceil(h)):
            wanted |= (F.col("_q_from") < rank) & (rank <= F.col("_q_to"))
    keys = [*by, "_q_range"]
    found = ranges.where(wanted).select(*[F.col(k).alias(f"_q_of_{k}") for k in keys], "_q_from", "_q_m", "_q_max", "_q_min")
    same = [F.col(k).eqNullSafe(F.col(f"_q_of_{k}")) for k in keys]
    w_range = Window.partitionBy(*keys).orderBy("_q_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        counts.join(found, same)
        .withColumn("_q_hi", F.col("_q_from") + F.sum("_q_n").over(w_range))
        .withColumn("_q_lo", F.col("_q_hi") - F.col("_q_n") + 1)
    )
    aggs = []
    for name, p in probs.items():
        h = F.lit(1.0) + (F.col("_q_m") - 1) * F.lit(float(p))
        for side, rank in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            hit = (F.col("_q_lo") <= rank) & (rank <= F.col("_q_hi"))
            aggs.append(F.max(F.when(hit, F.col("_q_v"))).alias(f"_q_{name}_{side}"))
        aggs.append(F.max(h - F.floor(h)).alias(f"_q_{name}_frac"))
    aggs.append(F.max("_q_m").alias("_q_m"))
    aggs += [F.max("_q_max").alias("_q_max"), F.min("_q_min").alias("_q_min")]
    grouped = ranked.groupBy(*by).agg(*aggs)
    outs = [F.col(b) for b in by]
    for name in probs:
        lo, hi, frac = (F.col(f"_q_{name}_{s}") for s in ("lo", "hi", "frac"))
        outs.append((lo + frac * (hi - lo)).alias(name))
    if count_as:
        outs.append(F.coalesce(F.col("_q_m"), F.lit(0)).cast("bigint").alias(count_as))
    if extremes:
        outs += [F.col("_q_max").alias("max"), F.col("_q_min").alias("min")]
    return grouped.select(*outs)


def mean_sd(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Mean and sample standard deviation (divisor n - 1) of non-null ``col``."""
    return df.groupBy(*by).agg(
        F.avg(F.col(col).cast("double")).alias("mean"),
        F.stddev_samp(F.col(col).cast("double")).alias("sd"),
    )


def median_range(
    df: DataFrame, col: str, by: Sequence[str] = (), count_as: str | None = None, all_groups: bool = False
) -> DataFrame:
    """Median, maximum and minimum of non-null ``col`` (max and min as doubles)."""
    return exact_quantiles(df, col, {"median": 0.5}, by, count_as=count_as, extremes=True, all_groups=all_groups)


def median_limits(df: DataFrame, key: str, col: str, by: Sequence[str], subjects: Column, z: float = 1.959964) -> DataFrame:
    """``lower`` and ``upper`` confidence limits of the median of ``col`` in each group of ``by``.

    The limits are the quantiles that the medians of resampled subjects have, worked out instead of
    drawn. A resample takes as many of the ``subjects`` as there are, with replacement, each with all
    its values. Its median is at most ``v`` when more of its values lie up to ``v`` than above. The sum
    of these surpluses is nearly normal; its mean, variance and skewness follow from running totals
    over the distinct values. ``z`` is the normal quantile of the limits, by default for 95%.

    Every subject may have many values or none. Null values don't count, and groups without values
    have no row. A window holds the distinct values of a group, such as lengths of time in days.
    """
    of_subject = Window.partitionBy(*by, key)
    rows = df.where(F.col(col).isNotNull()).select(
        *by,
        F.col(col).cast("double").alias("_v"),
        F.row_number().over(of_subject.orderBy(col)).cast("double").alias("_r"),
        F.count(F.lit(1)).over(of_subject).cast("double").alias("_n"),
    )
    # A subject's surplus starts at minus its number of values and rises by 2 at each of them.
    after, before = 2 * F.col("_r") - F.col("_n"), 2 * F.col("_r") - F.col("_n") - 2
    steps = rows.groupBy(*by, "_v").agg(
        *[F.sum(after**k - before**k).alias(f"_step{k}") for k in (1, 2, 3)],
        *[F.sum((-1) ** k * F.col("_n") ** (k - 1)).alias(f"_start{k}") for k in (1, 2, 3)],
    )
    group = Window.partitionBy(*by)
    upto = group.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    total = [F.sum(f"_start{k}").over(group) + F.sum(f"_step{k}").over(upto) for k in (1, 2, 3)]
    sums = steps.select(*by, "_v", *[t.alias(f"_s{k}") for k, t in enumerate(total, 1)], subjects.cast("double").alias("_all"))
    s1, s2, s3, n = (F.col(c) for c in ("_s1", "_s2", "_s3", "_all"))
    spread = F.sqrt(F.greatest(s2 - s1 * s1 / n, F.lit(0.0)))
    skew = F.when(spread > 0, (s3 - 3 * s1 * s2 / n + 2 * s1 * s1 * s1 / (n * n)) / (spread * spread) * (z * z - 1) / 6).otherwise(0.0)
    return sums.groupBy(*by).agg(
        *[
            F.coalesce(F.min(F.when(s1 + side * z * spread + skew >= 0, F.col("_v"))), F.max("_v")).alias(name)
            for name, side in (("lower", 1), ("upper", -1))
        ]
    )


def with_share(counts: DataFrame, n: str, denominator: DataFrame, denominator_col: str, out: str = "pct") -> DataFrame:
    """Add ``out = n / denominator * 100`` where ``denominator`` is a one-row table.

    The denominator row is stacked under the (small) count table and read back with a
    window, which keeps the plan free of cross joins.
    """
    flag = "_share_total"
    cols = counts.columns
    stacked = counts.withColumn(flag, F.lit(False)).unionByName(
        denominator.select(F.col(denominator_col).alias(n)).withColumn(flag, F.lit(True)),
        allowMissingColumns=True,
    )
    total = F.max(F.when(F.col(flag), F.col(n))).over(Window.partitionBy())
    return (
        stacked.withColumn(out, F.col(n).cast("double") / total.cast("double") * F.lit(100.0))
        .where(~F.col(flag))
        .select(*cols, out)
    )


def frequency(df: DataFrame, col: str, keep_null: bool = True, n: str = "n", out: str = "pct") -> DataFrame:
    """Rows per value of ``col`` as counts and percentages of all counted rows."""
    base = df if keep_null else df.where(F.col(col).isNotNull())
    counts = base.groupBy(col).agg(F.count(F.lit(1)).alias(n))
    total = F.sum(n).over(Window.partitionBy())
    return counts.withColumn(out, F.col(n).cast("double") / total.cast("double") * F.lit(100.0))


def prevalence(
    events: DataFrame,
    key: str,
    col: str,
    denominator: DataFrame,
    denominator_col: str = "n",
    distinct: bool = True,
    n: str = "n",
    out: str = "pct",
) -> DataFrame:
    """Keys (or events) per value of ``col`` as a share of a separate population size."""
    if distinct:
        counts = events.select(col, key).distinct().groupBy(col).agg(F.count(F.lit(1)).alias(n))
    else:
        counts = events.groupBy(col).agg(F.count(F.lit(1)).alias(n))
    return with_share(counts, n, denominator, denominator_col, out)


def cohort_size(df: DataFrame, key: str, out: str = "n") -> DataFrame:
    """Number of distinct non-null keys, as a one-row table."""
    return df.where(F.col(key).isNotNull()).select(key).distinct().agg(F.count(F.lit(1)).alias(out))


def profile_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: rows (nulls included), mean, max, min and interquartile range."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("_p")
    ).select("_p.key", "_p.value")
    basic = long.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.max("value").alias("max"),
        F.min("value").alias("min"),
    )
    quart = exact_quantiles(long, "value", {"q1": 0.25, "q3": 0.75}, by=["key"])
    return (
        basic.join(quart, "key", "left")
        .select("key", F.col("n").cast("bigint"), "mean", "max", "min", (F.col("q3") - F.col("q1")).alias("iqr"))
    )
