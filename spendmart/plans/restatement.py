"""How each month's spend grew as later deliveries arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmart.functions.parsing import parse_integer, parse_number, parse_timestamp, to_cents
from spendmart.functions.text import is_missing
from spendmart.plans.sql_text import cents, missing, parsed_ts, present
from spendmart.sources.raw import read_spend_raw
from spendmart.sources.warehouse import Star, read_star


def first_deliveries(raw: DataFrame) -> DataFrame:
    """Each transaction id with an amount as its first file (by ``landed_at``, then
    ``source_file``) has it. Of several rows there, the earliest date counts, then the
    smallest amount, nulls last."""
    rows = raw.where(~is_missing("Amount_spent")).select(
        parse_integer("Transaction_ID").alias("transaction_id"),
        "landed_at",
        "source_file",
        parse_timestamp("Transaction_date").alias("full_date"),
        to_cents(parse_number("Amount_spent")).alias("amount_spent"),
    )
    first = F.struct(
        "landed_at",
        "source_file",
        F.col("full_date").isNull().alias("undated"),
        "full_date",
        F.col("amount_spent").isNull().alias("no_amount"),
        "amount_spent",
    )
    found = rows.where("transaction_id is not null").groupBy("transaction_id").agg(F.min(first).alias("first"))
    return found.select("transaction_id", "first.landed_at", "first.full_date", "first.amount_spent")


def restated_months(star: Star, raw: DataFrame) -> DataFrame:
    """Transactions and total spend of every calendar month as known from the star
    (``as_of`` null) and at the end of each calendar month in which a file landed.

    Transactions without a date are left out. A month is listed from the start, with no
    transactions and a null total until some are known."""
    stored = star.fact.join(star.dim_date.select("date_id", "full_date"), "date_id")
    new = first_deliveries(raw).join(star.fact.select("transaction_id"), "transaction_id", "left_anti")
    landing_month = F.last_day(F.to_date("landed_at"))
    known = stored.select("full_date", F.lit(None).cast("date").alias("as_of"), "amount_spent").unionByName(
        new.select("full_date", landing_month.alias("as_of"), "amount_spent")
    )
    learned = known.where("full_date is not null").groupBy(F.trunc(F.to_date("full_date"), "month").alias("month_start"), "as_of").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount_spent").alias("total_spent")
    )
    # One date for each calendar month with deliveries.
    ends = [r["as_of"] for r in raw.select(landing_month.alias("as_of")).distinct().collect()]
    states = F.array(*[F.lit(end).cast("date") for end in [None, *ends]])
    listed = learned.select("month_start").distinct().select("month_start", F.explode(states).alias("as_of"), F.lit(0).alias("transactions"))
    steps = learned.unionByName(listed, allowMissingColumns=True).groupBy("month_start", "as_of").agg(
        F.sum("transactions").alias("transactions"), F.sum("total_spent").alias("total_spent")
    )
    so_far = Window.partitionBy("month_start").orderBy(F.asc_nulls_first("as_of"))
    return steps.select(
        "month_start",
        "as_of",
        F.sum("transactions").over(so_far).alias("transactions"),
        F.sum("total_spent").over(so_far).cast("decimal(38,2)").alias("total_spent"),
    )


def monthly_spend_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly spend of the stored star as the delivered files add to it."""
    return restated_months(read_star(spark, folder), read_spend_raw(spark, folder))


RESTATED_MONTHS_SQL = f"""
WITH delivered AS (
  SELECT CAST({present('Transaction_ID')} AS BIGINT) AS transaction_id, landed_at, source_file,
         {parsed_ts('Transaction_date')} AS full_date, CAST({present('Amount_spent')} AS DOUBLE) AS amount
  FROM spend_raw WHERE NOT {missing('Amount_spent')} AND NOT {missing('Transaction_ID')}),
priced AS (SELECT * EXCLUDE amount, CASE WHEN abs(amount) < 1e12 THEN {cents('amount')} END AS amount_spent FROM delivered),
firsts AS (
  SELECT * FROM priced WHERE transaction_id NOT IN (SELECT transaction_id FROM fact_customer_spending)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, source_file, full_date NULLS LAST, amount_spent NULLS LAST) = 1),
known AS (
  SELECT full_date, DATE '0001-01-01' AS since, amount_spent FROM fact_customer_spending JOIN dim_date USING (date_id)
  UNION ALL SELECT full_date, last_day(landed_at), amount_spent FROM firsts),
dated AS (SELECT CAST(date_trunc('month', full_date) AS DATE) AS month_start, * FROM known WHERE full_date IS NOT NULL),
states AS (SELECT NULL::DATE AS as_of UNION ALL SELECT DISTINCT last_day(landed_at) FROM spend_raw)
SELECT month_start, as_of,
       count(*) FILTER (WHERE since <= coalesce(as_of, DATE '0001-01-01')) AS transactions,
       CAST(sum(amount_spent) FILTER (WHERE since <= coalesce(as_of, DATE '0001-01-01')) AS DECIMAL(38,2)) AS total_spent
FROM dated CROSS JOIN states GROUP BY ALL
"""
