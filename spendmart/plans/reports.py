"""Exploratory report tables over silver (the data behind the spending charts)
and the monthly series built on them.

Report aggregates skip null groups (segment, payment method, state, age
band), unlike the SQL queries over the star, which keep a null group.
Amounts are silver doubles, unrounded.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmart.functions.bands import age_group, band_positions
from spendmart.model import AGE_BAND_LABELS
from spendmart.operators.histogram import equal_width_histogram
from spendmart.operators.series import (
    fill_months,
    linear_fit,
    month_index,
    monthly_totals,
    trailing_mean,
    trend_forecast,
)
from spendmart.plans.gold import fact_rows
from spendmart.plans.silver import silver_table
from spendmart.plans.sql_text import age_band, over_silver
from spendmart.session import literal_table, new_work_dir, run_concurrently
from spendmart.sources.warehouse import read_star

log = logging.getLogger("spendmart.reports")

HISTOGRAM_BINS = 50


def amount_histogram_table(silver: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Silver amounts in ``bins`` equal-width bins from min to max, empty bins included."""
    return equal_width_histogram(silver, "amount_spent", bins)


def mean_by_segment_table(silver: DataFrame) -> DataFrame:
    """Mean amount per non-null segment, ascending."""
    g = silver.where(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.avg("amount_spent").alias("mean_amount")
    )
    return g.orderBy("mean_amount")


def total_by_payment_table(silver: DataFrame) -> DataFrame:
    """Total amount per non-null payment method, ascending."""
    g = silver.where(F.col("payment_method").isNotNull()).groupBy("payment_method").agg(
        F.sum("amount_spent").alias("total_amount")
    )
    return g.orderBy("total_amount")


def monthly_resample_table(silver: DataFrame) -> DataFrame:
    """Total amount per calendar month from the first to the last dated row,
    labelled by month end; months without rows are 0."""
    filled = fill_months(monthly_totals(silver, "transaction_date", "amount_spent"))
    return filled.select("month_end", F.col("total").cast("double").alias("total_amount")).orderBy("month_end")


def mean_by_age_group_table(silver: DataFrame) -> DataFrame:
    """Mean amount per age band in band order; all six bands, null when empty."""
    banded = silver.select(age_group("age").alias("age_group"), "amount_spent").where(
        F.col("age_group").isNotNull()
    )
    means = banded.groupBy("age_group").agg(F.avg("amount_spent").alias("mean_amount"))
    bands = band_positions(silver.sparkSession)
    return bands.join(means, "age_group", "left").select("age_group", "position", "mean_amount").orderBy("position")


def top_states_table(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` non-null states with the highest total amount, ranked."""
    totals = silver.where(F.col("state_name").isNotNull()).groupBy("state_name").agg(
        F.sum("amount_spent").alias("total_amount")
    )
    order = [F.desc("total_amount"), F.asc("state_name")]
    top = totals.orderBy(*order).limit(k)
    # The window runs over the k kept rows only.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).orderBy("rank")


REPORTS = {
    "amount_histogram": amount_histogram_table,
    "mean_by_segment": mean_by_segment_table,
    "total_by_payment": total_by_payment_table,
    "monthly_resample": monthly_resample_table,
    "mean_by_age_group": mean_by_age_group_table,
    "top_states_report": top_states_table,
}

def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write a report table (small by construction) and read it back."""
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Grouping sets of the single report pass, by the column each one groups.
REPORT_KEYS = ["segment", "payment_method", "month_start", "age_group", "state_name", "amount_spent"]


def report_aggregates(silver: DataFrame) -> DataFrame:
    """Everything the six reports need, from one scan of silver: amount sum
    and row count per segment, payment method, calendar month, age band and
    state, and row count per distinct amount (for the histogram). One
    aggregation with grouping sets, combined on the map side; ``grouped``
    names the key of each output row."""
    keyed = silver.select(
        "segment",
        "payment_method",
        F.trunc(F.to_date("transaction_date"), "month").alias("month_start"),
        age_group("age").alias("age_group"),
        "state_name",
        "amount_spent",
    )
    g = keyed.groupingSets([[F.col(k)] for k in REPORT_KEYS], *REPORT_KEYS).agg(
        F.sum("amount_spent").alias("total"),
        F.count(F.lit(1)).alias("n"),
        *[F.grouping(k).alias(f"_g_{k}") for k in REPORT_KEYS],
    )
    grouped = None
    for k in REPORT_KEYS:
        cond = F.col(f"_g_{k}") == 0
        grouped = F.when(cond, F.lit(k)) if grouped is None else grouped.when(cond, F.lit(k))
    return g.select(grouped.alias("grouped"), *REPORT_KEYS, "total", "n")


def reports_from_aggregates(agg: DataFrame, bins: int = HISTOGRAM_BINS) -> dict[str, DataFrame]:
    """The six report tables from :func:`report_aggregates` rows."""

    def part(key):
        return agg.where(F.col("grouped") == key)

    segment = part("segment").where(F.col("segment").isNotNull())
    payment = part("payment_method").where(F.col("payment_method").isNotNull())
    months = part("month_start").where(F.col("month_start").isNotNull()).select("month_start", "total")
    bands = part("age_group").where(F.col("age_group").isNotNull())
    states = part("state_name").where(F.col("state_name").isNotNull())
    amounts = part("amount_spent").select("amount_spent", "n")
    order = [F.desc("total_amount"), F.asc("state_name")]
    top = states.select("state_name", F.col("total").alias("total_amount")).orderBy(*order).limit(10)
    band_means = bands.select("age_group", (F.col("total") / F.col("n")).alias("mean_amount"))
    return {
        "amount_histogram": equal_width_histogram(amounts, "amount_spent", bins, weight="n"),
        "mean_by_segment": segment.select("segment", (F.col("total") / F.col("n")).alias("mean_amount")).orderBy(
            "mean_amount"
        ),
        "total_by_payment": payment.select("payment_method", F.col("total").alias("total_amount")).orderBy(
            "total_amount"
        ),
        "monthly_resample": fill_months(months)
        .select("month_end", F.col("total").cast("double").alias("total_amount"))
        .orderBy("month_end"),
        "mean_by_age_group": band_positions(agg.sparkSession)
        .join(band_means, "age_group", "left")
        .select("age_group", "position", "mean_amount")
        .orderBy("position"),
        "top_states_report": top.withColumn(
            "rank", F.row_number().over(Window.orderBy(*order)).cast("int")
        ).orderBy("rank"),
    }


def write_reports(silver: DataFrame, folder: str) -> DataFrame:
    """Compute and write the six report tables from one read of silver: one
    grouping-sets aggregation (written, so the reports read it rather than
    silver), then the six small tables from it. Returns
    ``(report, rows_written)``."""
    spark = silver.sparkSession
    report_aggregates(silver).write.mode("overwrite").parquet(f"{folder}/_aggregates")
    agg = spark.read.parquet(f"{folder}/_aggregates")
    tables = reports_from_aggregates(agg)

    def report_task(name):
        return lambda: (name, write_report(tables[name], f"{folder}/{name}").count())

    written = run_concurrently([report_task(n) for n in REPORTS])
    log.info("reports written to %s: %s", folder, written)
    return literal_table(spark, written, "report string, rows_written bigint")


def _report_job(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        table = REPORTS[name](silver_table(spark, folder))
        return write_report(table, f"{new_work_dir(spark, 'report')}/{name}")

    job.__name__ = name
    job.__doc__ = f"Write the {name.replace('_', ' ')} report table from silver and return it."
    return job


amount_histogram = _report_job("amount_histogram")
mean_by_segment = _report_job("mean_by_segment")
total_by_payment = _report_job("total_by_payment")
monthly_resample = _report_job("monthly_resample")
mean_by_age_group = _report_job("mean_by_age_group")
top_states_report = _report_job("top_states_report")


def exploratory_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All six report tables from one silver; one row per report written."""
    return write_reports(silver_table(spark, folder), f"{new_work_dir(spark, 'reports')}")


def monthly_series(silver: DataFrame) -> DataFrame:
    """Gap-filled monthly totals with ``x`` = months since the first month."""
    filled = fill_months(monthly_totals(silver, "transaction_date", "amount_spent"))
    return month_index(filled.select("month_start", "month_end", F.col("total").alias("y")))


def monthly_spend_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares linear trend of the gap-filled monthly spend series."""
    return linear_fit(monthly_series(silver_table(spark, folder)))


def monthly_spend_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Three-month trailing average of the gap-filled monthly series."""
    series = monthly_resample_table(silver_table(spark, folder))
    return trailing_mean(series, "month_end", "total_amount", 3).orderBy("month_end")


FORECAST_MONTHS = 6


def star_monthly_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly spend the star holds once the raw deliveries are loaded: stored
    fact rows by month, plus incoming silver rows whose transaction id is not
    stored yet (in cents, as the load would write them)."""
    star = read_star(spark, folder)
    by_date = star.fact.groupBy("date_id").agg(F.sum("amount_spent").alias("amount_spent"))
    stored = by_date.join(star.dim_date.select("date_id", "full_date"), "date_id").select(
        F.col("full_date").alias("ts"), "amount_spent"
    )
    rows = fact_rows(silver_table(spark, folder))
    incoming = rows.join(star.fact.select("transaction_id"), "transaction_id", "left_anti").select(
        F.col("full_date").alias("ts"), "amount_spent"
    )
    return monthly_totals(stored.unionByName(incoming), "ts", "amount_spent")


def monthly_spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Total spend forecast for the coming months from the trend of the
    monthly series of the refreshed star, with 95% prediction bands."""
    return forecast_from_totals(star_monthly_after_load(spark, folder))


def forecast_from_totals(totals: DataFrame, months: int = FORECAST_MONTHS) -> DataFrame:
    """Forecast of the ``months`` after the last ``month_start`` of ``totals``.

    A month without any transaction was not delivered: its spend is unknown, not
    zero, so it has no part in the trend, and the months around it keep their
    distance."""
    points = month_index(totals.select("month_start", F.col("total").cast("double").alias("y")))
    return trend_forecast(points, months)



# DuckDB SQL stating what the reports return.

_BANDS_VALUES = ", ".join(f"('{label}', {i + 1})" for i, label in enumerate(AGE_BAND_LABELS))

AMOUNT_HISTOGRAM_SQL = over_silver(
    f"""
, r0 AS (SELECT min(amount_spent) AS lo0, max(amount_spent) AS hi0 FROM silver),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / {HISTOGRAM_BINS}) AS lower,
                CASE WHEN i = {HISTOGRAM_BINS - 1} THEN hi ELSE lo + (i + 1) * ((hi - lo) / {HISTOGRAM_BINS}) END AS upper
         FROM r, range({HISTOGRAM_BINS}) t(i))
SELECT bin, lower, upper,
       (SELECT CAST(count(*) AS BIGINT) FROM silver
        WHERE amount_spent >= lower AND (amount_spent < upper OR (bin = {HISTOGRAM_BINS - 1} AND amount_spent <= upper)))
       AS count
FROM bins
""".replace("\n, r0", ", r0", 1)
)

MEAN_BY_SEGMENT_SQL = over_silver(
    "SELECT segment, avg(amount_spent) AS mean_amount FROM silver WHERE segment IS NOT NULL GROUP BY segment"
)

TOTAL_BY_PAYMENT_SQL = over_silver(
    "SELECT payment_method, sum(amount_spent) AS total_amount FROM silver "
    "WHERE payment_method IS NOT NULL GROUP BY payment_method"
)

_MONTHLY_SQL = """
, m AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS ms, sum(amount_spent) AS t
       FROM silver WHERE transaction_date IS NOT NULL GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(CAST((SELECT min(ms) FROM m) AS TIMESTAMP),
                                             CAST((SELECT max(ms) FROM m) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS ms),
monthly AS (SELECT spine.ms, last_day(spine.ms) AS month_end, coalesce(m.t, 0.0) AS total_amount
            FROM spine LEFT JOIN m USING (ms))
"""

MONTHLY_RESAMPLE_SQL = over_silver(_MONTHLY_SQL + "SELECT month_end, total_amount FROM monthly")

MEAN_BY_AGE_GROUP_SQL = over_silver(
    f"""
, bands AS (SELECT * FROM (VALUES {_BANDS_VALUES}) t(age_group, position)),
means AS (SELECT {age_band('age')} AS age_group, avg(amount_spent) AS mean_amount FROM silver GROUP BY 1)
SELECT bands.age_group, CAST(bands.position AS INTEGER) AS position, means.mean_amount
FROM bands LEFT JOIN means USING (age_group)
"""
)

TOP_STATES_REPORT_SQL = over_silver(
    """
SELECT state_name, total_amount, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT state_name, total_amount, row_number() OVER (ORDER BY total_amount DESC, state_name ASC) AS rnk
  FROM (SELECT state_name, sum(amount_spent) AS total_amount FROM silver
        WHERE state_name IS NOT NULL GROUP BY state_name) g) r
WHERE rnk <= 10
"""
)

EXPLORATORY_REPORTS_SQL = over_silver(
    _MONTHLY_SQL
    + f"""
SELECT 'amount_histogram' AS report, CAST({HISTOGRAM_BINS} AS BIGINT) AS rows_written
UNION ALL SELECT 'mean_by_segment', count(DISTINCT segment) FROM silver
UNION ALL SELECT 'total_by_payment', count(DISTINCT payment_method) FROM silver
UNION ALL SELECT 'monthly_resample', count(*) FROM monthly
UNION ALL SELECT 'mean_by_age_group', {len(AGE_BAND_LABELS)}
UNION ALL SELECT 'top_states_report', least(10, count(DISTINCT state_name)) FROM silver
"""
)

MONTHLY_MOVING_AVERAGE_SQL = over_silver(
    _MONTHLY_SQL
    + """
SELECT month_end, total_amount,
       avg(total_amount) OVER (ORDER BY month_end ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3
FROM monthly
"""
)

MONTHLY_TREND_SQL = over_silver(
    _MONTHLY_SQL
    + """
, pts AS (SELECT date_diff('month', (SELECT min(ms) FROM monthly), ms) AS x, total_amount AS y FROM monthly)
SELECT CAST(count(*) AS BIGINT) AS months, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r_squared
FROM pts
""".replace("\n, pts", ", pts", 1)
)
