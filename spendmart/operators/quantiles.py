"""Exact order statistics of a numeric column without gathering it anywhere.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which for a global quantile over a large table means one
task holding all distinct values. Here the values are first counted per
order-preserving bucket (a bounded number of buckets: a fixed number per
power of two), the buckets holding the wanted ranks are found from those
counts, and only the values of those few buckets are counted again to read
the exact ranks. Two passes over the column, each a partial-then-final
aggregation; nothing but a handful of rows reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per power of two; a bucket spans a relative width of about 1%.
_BUCKETS_PER_OCTAVE = 64
_OFFSET = 1_000_000


def _bucket(x: Column) -> Column:
    """Monotone non-decreasing bucket number of a double: negative values
    below zero below positive values, finer per power of two."""
    octave = F.least(F.greatest(F.log2(F.abs(x)), F.lit(-1100.0)), F.lit(1100.0))
    step = F.floor(octave * F.lit(float(_BUCKETS_PER_OCTAVE)))
    return (
        F.when(x > 0, F.lit(_OFFSET) + step)
        .when(x < 0, -F.lit(_OFFSET) - step)
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def values_at_ranks(df: DataFrame, column: str, ranks_of_n) -> tuple[int, dict[int, float]]:
    """Count the non-null values of ``column`` and return them at chosen
    0-based ranks of the ascending order.

    ``ranks_of_n`` maps the count ``n`` to the ranks wanted. Returns ``n`` and
    ``{rank: value}``.
    """
    x = F.col(column).cast("double")
    values = df.select(x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    bucketed = values.select(_bucket(F.col("x")).alias("b"), "x")

    # Pass 1: counts per bucket (a bounded table), cumulated in bucket order.
    counts = bucketed.groupBy("b").agg(F.count(F.lit(1)).alias("c")).cache()
    order = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulated = counts.select("b", "c", (F.sum("c").over(order) - F.col("c")).alias("start"))
    total = counts.agg(F.sum("c")).first()[0]
    n = int(total or 0)
    if n == 0:
        counts.unpersist()
        return 0, {}
    wanted = sorted({int(r) for r in ranks_of_n(n)})
    rank_filter = None
    for r in wanted:
        cond = (F.col("start") <= F.lit(r)) & (F.lit(r) < F.col("start") + F.col("c"))
        rank_filter = cond if rank_filter is None else (rank_filter | cond)
    targets = {row["b"]: row["start"] for row in cumulated.where(rank_filter).collect()}
    counts.unpersist()

    # Pass 2: distinct values of the few target buckets with their counts.
    in_targets = bucketed.where(F.col("b").isin(list(targets)))
    value_counts = in_targets.groupBy("b", "x").agg(F.count(F.lit(1)).alias("c"))
    within = Window.partitionBy("b").orderBy("x").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    starts = F.create_map(*[e for b, s in targets.items() for e in (F.lit(b), F.lit(s))])
    ranked = value_counts.select(
        "x", "c", (starts[F.col("b")] + F.sum("c").over(within) - F.col("c")).alias("start")
    )
    value_filter = None
    for r in wanted:
        cond = (F.col("start") <= F.lit(r)) & (F.lit(r) < F.col("start") + F.col("c"))
        value_filter = cond if value_filter is None else (value_filter | cond)
    hits = ranked.where(value_filter).collect()
    found = {}
    for r in wanted:
        for row in hits:
            if row["start"] <= r < row["start"] + row["c"]:
                found[r] = row["x"]
                break
    return n, found


def exact_quantiles(df: DataFrame, column: str, probabilities) -> tuple[int, list[float | None]]:
    """Exact quantiles with linear interpolation between closest ranks:
    for ``h = (n - 1) * p``, ``x[floor(h)] + (h - floor(h)) * (x[floor(h) + 1] - x[floor(h)])``.

    Returns the count of non-null values and one value per probability
    (``None`` for an empty column).
    """
    probabilities = list(probabilities)

    def ranks(n):
        out = []
        for p in probabilities:
            h = (n - 1) * p
            lo = math.floor(h)
            out += [lo, min(lo + 1, n - 1)]
        return out

    n, at = values_at_ranks(df, column, ranks)
    if n == 0:
        return 0, [None for _ in probabilities]
    result = []
    for p in probabilities:
        h = (n - 1) * p
        lo = math.floor(h)
        hi = min(lo + 1, n - 1)
        result.append(at[lo] + (h - lo) * (at[hi] - at[lo]))
    return n, result


def exact_median(df: DataFrame, column: str) -> tuple[int, float | None]:
    """Exact median skipping nulls: the middle value, or the mean of the two
    middle values for an even count. Returns ``(count, median)``."""

    def ranks(n):
        return [(n - 1) // 2, n // 2]

    n, at = values_at_ranks(df, column, ranks)
    if n == 0:
        return 0, None
    a, b = at[(n - 1) // 2], at[n // 2]
    return n, a if (n % 2 == 1) else (a + b) / 2


def median_from_counts(counts: DataFrame, value: str, number: str, groups=()) -> DataFrame:
    """Exact median of each group from the counts (``number``) of its distinct values:
    the columns of ``groups``, ``present``, the number of values, and ``median``. Counts
    of several deliveries may be listed side by side. Meant for values with few
    distinct ones, such as ages; nulls are passed over."""
    merged = counts.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.sum(number).alias("n"))
    group = Window.partitionBy(*groups)
    upto = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = merged.withColumns({"present": F.sum("n").over(group), "upto": F.sum("n").over(upto)})
    lower = F.min(F.when(F.col("upto") > F.floor((F.col("present") - 1) / 2), F.col(value)))
    upper = F.min(F.when(F.col("upto") > F.floor(F.col("present") / 2), F.col(value)))
    return ranked.groupBy(*groups, "present").agg(((lower + upper) / 2).alias("median"))
