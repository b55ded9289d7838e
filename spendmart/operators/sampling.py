"""Exact-size stratified sampling without sorting a whole stratum.

Every row gets a uniform random key. In a stratum of ``m`` rows the sample is
the ``k = ceil(fraction * m)`` rows with the smallest keys. Their threshold
lies near ``k / m``, so rows below ``k / m - delta`` are taken outright, rows
above ``k / m + delta`` are left out, and only the narrow band in between
(about ``2 * delta * m`` rows, a few standard deviations of the binomial
count) is ranked per stratum. A stratum holding a third of all rows therefore
never lands in one task; if a band turns out too narrow (a rare event) it is
widened and that step repeated, so the sample size is always exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "_sample_key"


def _band(k, m, width: float):
    """Lower and upper key bounds around k / m, ``width`` standard deviations wide."""
    p = k / m
    sd = F.sqrt(F.greatest(k, F.lit(1)).cast("double")) / m
    half = F.lit(width) * sd + F.lit(2.0) / m
    return F.greatest(p - half, F.lit(0.0)), F.least(p + half, F.lit(1.0))


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int, width: float = 6.0) -> DataFrame:
    """Exactly ``ceil(fraction * m)`` uniformly drawn rows from each stratum of
    ``m`` rows (null is a stratum; identical rows are distinct draws).

    The same input read the same way and the same ``seed`` give the same sample.
    """
    keyed = df.withColumn(KEY, F.rand(seed))
    exact_fraction = F.lit(Decimal(str(fraction)))
    sizes = keyed.groupBy(stratum).agg(F.count(F.lit(1)).alias("_m")).select(
        stratum, "_m", F.ceil(F.col("_m") * exact_fraction).cast("bigint").alias("_k")
    )
    # Band widths to try, in standard deviations; None takes whole strata.
    for attempt in (width, 4 * width, None):
        if attempt is None:
            lo, hi = F.lit(0.0), F.lit(2.0)
        else:
            lo, hi = _band(F.col("_k"), F.col("_m"), attempt)
        bounds = sizes.select(stratum, "_k", lo.alias("_lo"), hi.alias("_hi"))
        cond = F.col(f"r.{stratum}").eqNullSafe(F.col(f"b.{stratum}"))
        tagged = keyed.alias("r").join(bounds.alias("b"), cond).select("r.*", "b._k", "b._lo", "b._hi")
        if attempt is None:
            break
        too_narrow = (
            tagged.groupBy(stratum)
            .agg(
                F.max("_k").alias("_k"),
                F.count_if(F.col(KEY) < F.col("_lo")).alias("_below"),
                F.count_if(F.col(KEY) < F.col("_hi")).alias("_upto"),
            )
            .where((F.col("_below") > F.col("_k")) | (F.col("_upto") < F.col("_k")))
        )
        if too_narrow.limit(1).count() == 0:
            break
    below = tagged.where(F.col(KEY) < F.col("_lo"))
    band = tagged.where((F.col(KEY) >= F.col("_lo")) & (F.col(KEY) < F.col("_hi")))
    counts_below = below.groupBy(stratum).agg(F.count(F.lit(1)).alias("_below"))
    cond_b = F.col(f"x.{stratum}").eqNullSafe(F.col(f"c.{stratum}"))
    band_ranked = (
        band.alias("x")
        .join(counts_below.alias("c"), cond_b, "left")
        .select("x.*", F.coalesce(F.col("c._below"), F.lit(0)).alias("_below"))
        .withColumn("_rank", F.row_number().over(Window.partitionBy(stratum).orderBy(KEY)))
        .where(F.col("_rank") <= F.col("_k") - F.col("_below"))
    )
    columns = df.columns
    return below.select(*columns).unionByName(band_ranked.select(*columns))
