"""Daily replay of deliveries into the star, and a monthly aggregate kept up
to date by each load instead of being recomputed from the whole fact.

Each day's load depends on the star the earlier days left (which ids are stored,
which members exist). The days are cleaned, resolved and checked together, by the
rule that the earliest day with an id or a new member brings it. Then each day's
rows are appended as a load of its own, in day order.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.model import FACT_TABLE
from spendmart.plans.gold import staged_in_order, wide_view
from spendmart.plans.silver import build_silver_of_each
from spendmart.plans.sql_text import ordered_load_sql
from spendmart.session import literal_table, new_work_dir
from spendmart.sources.raw import read_spend_raw
from spendmart.sources.warehouse import Star, Warehouse

log = logging.getLogger("spendmart.replay")

MONTHLY_SCHEMA = "year int, month int, total_spent decimal(38,2), transactions bigint"
VERSIONS_SCHEMA = f"{MONTHLY_SCHEMA}, version int, fact_rows bigint"


def landing_days(raw: DataFrame) -> list:
    """Calendar dates of ``landed_at`` present in the raw records, ascending."""
    days = raw.select(F.to_date("landed_at").alias("day")).distinct().orderBy("day")
    return [r["day"] for r in days.collect()]


def silver_of_days(raw: DataFrame, days: list) -> DataFrame:
    """Silver rows of some landing days, each cleaned alone, with the day as their ``delivery``."""
    day = F.to_date("landed_at")
    return build_silver_of_each(raw.where(day.isin(days)).withColumn("delivery", day.cast("string")))


def monthly_aggregate(fact: DataFrame, dim_date: DataFrame, *by: str) -> DataFrame:
    """Total spend and fact rows per (year, month) of the referenced date, and per value of
    the fact's columns ``by``."""
    per_date = fact.where(F.col("date_id").isNotNull()).groupBy("date_id", *by).agg(
        F.sum("amount_spent").alias("total"), F.count(F.lit(1)).alias("n")
    )
    joined = per_date.join(dim_date.select("date_id", "year", "month"), "date_id")
    return joined.groupBy("year", "month", *by).agg(
        F.sum("total").cast("decimal(38,2)").alias("total_spent"), F.sum("n").cast("bigint").alias("transactions")
    )


def merge_monthly(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Add a delta aggregate to a stored one, month by month (nulls match)."""
    cond = F.col("s.year").eqNullSafe(F.col("d.year")) & F.col("s.month").eqNullSafe(F.col("d.month"))
    merged = stored.alias("s").join(delta.alias("d"), cond, "full_outer")

    def add(c):
        return F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))

    return merged.select(
        F.coalesce(F.col("s.year"), F.col("d.year")).alias("year"),
        F.coalesce(F.col("s.month"), F.col("d.month")).alias("month"),
        F.when(F.col("s.total_spent").isNull() & F.col("d.total_spent").isNull(), F.lit(None))
        .otherwise(add("total_spent"))
        .cast("decimal(38,2)")
        .alias("total_spent"),
        add("transactions").cast("bigint").alias("transactions"),
    )


class MonthlyAggregate:
    """A stored monthly spend aggregate that follows the star's fact.

    Every update adds a version to the folder, in one file, so that it is there
    as a whole or not at all; the latest one counts. A version also says how many
    fact rows it covers. If a load stopped before its update, that number differs
    from the fact's, and :meth:`catch_up` computes the aggregate anew."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        literal_table(spark, [], VERSIONS_SCHEMA).coalesce(1).write.mode("ignore").parquet(folder)

    def _latest(self) -> tuple[int, int, DataFrame]:
        """Number of the latest version, the fact rows it covers, and its months."""
        versions = self.spark.read.schema(VERSIONS_SCHEMA).parquet(self.folder)
        last = versions.agg(F.max(F.struct("version", "fact_rows")).alias("last")).first()["last"] or (0, 0)
        return last[0], last[1], versions.where(F.col("version") == last[0]).drop("version", "fact_rows")

    def _add_version(self, months: DataFrame, version: int, fact_rows: int) -> None:
        marked = months.withColumns({"version": F.lit(version), "fact_rows": F.lit(fact_rows).cast("bigint")})
        # One row per calendar month.
        marked.coalesce(1).write.mode("append").parquet(self.folder)

    def current(self) -> DataFrame:
        return self._latest()[2]

    def catch_up(self, star: Star) -> None:
        """Compute the aggregate from the whole fact, unless it covers it already."""
        version, covered, _ = self._latest()
        stored = star.fact.count()
        if stored != covered:
            self._add_version(monthly_aggregate(star.fact, star.dim_date), version + 1, stored)

    def add_fact_rows(self, added: int, new_months: DataFrame) -> None:
        """Fold ``added`` newly written fact rows into the aggregate, given as their months."""
        if added:
            version, covered, months = self._latest()
            self._add_version(merge_monthly(months, new_months), version + 1, covered + added)


def replay_daily(
    spark: SparkSession, raw: DataFrame, warehouse: Warehouse, aggregate: MonthlyAggregate | None = None
) -> Warehouse:
    """One incremental load per landing day, in day order; each day's rows
    are cleaned alone (their own median age). A failing day stops the replay
    with nothing of that day written. A replay that was stopped anywhere is
    finished by running it again."""
    if aggregate is not None:
        aggregate.catch_up(warehouse.star())
    for days, loads in staged_in_order(warehouse, landing_days(raw), partial(silver_of_days, raw), apart=True):
        if aggregate is not None:
            dates = warehouse.table("dim_date").unionByName(loads.staged_table("dim_date").drop("delivery"))
            months = f"{loads.stage_root}/_months"
            monthly_aggregate(loads.staged_table(FACT_TABLE), dates, "delivery").coalesce(1).write.parquet(months)
            months = spark.read.schema(f"{MONTHLY_SCHEMA}, delivery string").parquet(months)
        for day in map(str, days):
            load = loads.of(day).run()
            if aggregate is not None:
                aggregate.add_fact_rows(load.rows_added()[FACT_TABLE], months.where(F.col("delivery") == day).drop("delivery"))
            log.info("loaded landing day %s", day)
    return warehouse


def daily_incremental_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the deliveries as daily incremental loads into the stored star."""
    warehouse = Warehouse.create(spark, new_work_dir(spark, "daily"), base=folder)
    replay_daily(spark, read_spend_raw(spark, folder), warehouse)
    return wide_view(warehouse.star())


def monthly_aggregate_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a monthly spend aggregate current through the daily loads."""
    work = new_work_dir(spark, "monthly-agg")
    warehouse = Warehouse.create(spark, f"{work}/warehouse", base=folder)
    aggregate = MonthlyAggregate(spark, f"{work}/monthly")
    replay_daily(spark, read_spend_raw(spark, folder), warehouse, aggregate)
    return aggregate.current()


# DuckDB SQL for the fact rows after the daily replay and the
# maintained monthly aggregate.

DAILY_LOADS_SQL = ordered_load_sql("CAST(landed_at AS DATE)")

MAINTAINED_MONTHLY_SQL = f"""
WITH fr AS ({DAILY_LOADS_SQL}),
stored AS (SELECT d.year, d.month, f.amount_spent FROM fact_customer_spending f JOIN dim_date d ON f.date_id = d.date_id),
added AS (SELECT year(full_date) AS year, month(full_date) AS month, amount_spent FROM fr
          WHERE transaction_id NOT IN (SELECT transaction_id FROM fact_customer_spending))
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(sum(amount_spent) AS DECIMAL(38,2)) AS total_spent, CAST(count(*) AS BIGINT) AS transactions
FROM (SELECT * FROM stored UNION ALL SELECT * FROM added) t GROUP BY year, month
"""
