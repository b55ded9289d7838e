"""Equal-width histogram of a numeric column with empty bins included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(df: DataFrame, column: str, bins: int, weight: str | None = None) -> DataFrame:
    """Count values in ``bins`` equal-width bins from the minimum to the maximum.

    Edges are ``lo + i * ((hi - lo) / bins)`` in double precision and the last
    edge is ``hi``; bins are left-closed and the last one also holds ``hi``.
    When all values are equal the range is widened by 0.5 on each side. A
    value's bin is first estimated by division and then moved by one when it
    lies outside its bin's edges, so values on an edge land where the edge
    comparison puts them. One pass for the range, one for the counts; the
    bin spine is generated by Spark. With ``weight``, each row stands for
    that many values (for example distinct values with their counts).
    """
    x = F.col(column).cast("double")
    w = F.col(weight) if weight else F.lit(1)
    values = df.select(x.alias("x"), w.alias("w")).where(F.col("x").isNotNull())
    row = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = df.sparkSession
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if row["lo"] is None:
        return spine.select(
            "bin",
            F.lit(None).cast("double").alias("lower"),
            F.lit(None).cast("double").alias("upper"),
            F.lit(0).cast("bigint").alias("count"),
        )
    lo, hi = float(row["lo"]), float(row["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / bins

    def lower_edge(b):
        return F.lit(lo) + b.cast("double") * F.lit(step)

    def upper_edge(b):
        return F.when(b >= bins - 1, F.lit(hi)).otherwise(F.lit(lo) + (b + 1).cast("double") * F.lit(step))

    guess = F.least(F.greatest(F.floor((F.col("x") - F.lit(lo)) / F.lit(step)), F.lit(0)), F.lit(bins - 1))
    b = guess.cast("int")
    moved = (
        F.when((F.col("x") < lower_edge(b)) & (b > 0), b - 1)
        .when((F.col("x") >= upper_edge(b)) & (b < bins - 1), b + 1)
        .otherwise(b)
    )
    counts = values.select(moved.alias("bin"), "w").groupBy("bin").agg(F.sum("w").alias("count"))
    out = spine.join(counts, "bin", "left")
    bcol = F.col("bin")
    return out.select(
        "bin",
        lower_edge(bcol).alias("lower"),
        upper_edge(bcol).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    ).orderBy("bin")
