"""Cheap approximate statistics for monitoring at scale, and sampling.

Each uses a bounded-memory sketch or a bounded candidate set: quantiles with
Spark's Greenwald-Khanna ``percentile_approx``, distinct counts with
HyperLogLog++ (``approx_count_distinct``), heavy hitters with a one-pass
frequent-items summary followed by exact counts of its few candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.functions.bands import age_group
from spendmart.operators.sampling import stratified_sample
from spendmart.plans.silver import silver_table
from spendmart.sources.raw import read_spend_raw, typed_scan

QUANTILE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# percentile_approx accuracy: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation for distinct counts.
DISTINCT_RSD = 0.005


def approximate_quantiles(df: DataFrame, column: str, probabilities, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per probability with an approximate quantile (an actual value)."""
    q = df.agg(F.percentile_approx(F.col(column).cast("double"), list(probabilities), accuracy).alias("q"))
    return q.select(
        F.posexplode(
            F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias("amount"))
        )
    ).select(F.col("col.p").alias("p"), F.col("col.amount").alias("amount"))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of silver amounts (rank error 1/10000 of rows)."""
    return approximate_quantiles(silver_table(spark, folder), "amount_spent", QUANTILE_PROBABILITIES)


def approx_median_age(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median of the present raw ages, with their exact count."""
    typed = typed_scan(read_spend_raw(spark, folder))
    return typed.agg(
        F.percentile_approx("Age", 0.5, QUANTILE_ACCURACY).alias("approx_median"),
        F.count("Age").alias("present"),
    )


def approx_distinct_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct silver timestamps (sizes the date dimension)."""
    silver = silver_table(spark, folder)
    return silver.agg(F.approx_count_distinct("transaction_date", DISTINCT_RSD).alias("estimate"))


def approx_distinct_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct customer profiles in silver (nulls are values)."""
    silver = silver_table(spark, folder)
    profile = F.struct(
        "gender", "age", age_group("age").alias("age_group"), "marital_status", "employee_status", "referral"
    )
    return silver.agg(F.approx_count_distinct(profile, DISTINCT_RSD).alias("estimate"))


def heavy_hitters(df: DataFrame, column: str, share: float, candidate_share: float) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of the non-null rows.

    A one-pass frequent-items summary at ``candidate_share`` (< ``share``)
    yields at most ``1 / candidate_share`` candidates that include every
    value above that share; the candidates are then counted exactly in a
    second pass (a filter against that bounded list)."""
    present = df.select(column).where(F.col(column).isNotNull())
    candidates = present.stat.freqItems([column], candidate_share).first()[0]
    counted = present.where(F.col(column).isin(list(candidates))).groupBy(column).agg(
        F.count(F.lit(1)).alias("est_rows")
    )
    total = present.count()
    return counted.where(F.col("est_rows") >= F.lit(share * total))


def approx_top_states(spark: SparkSession, folder: str) -> DataFrame:
    """States holding at least 5% of silver rows, with their row counts."""
    silver = silver_table(spark, folder)
    return heavy_hitters(silver, "state_name", 0.05, 0.04).select("state_name", "est_rows")


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def stratified_sample_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """A 1% random sample of silver rows within each state, exact per-state sizes."""
    return stratified_sample(silver_table(spark, folder), "state_name", SAMPLE_FRACTION, SAMPLE_SEED)
