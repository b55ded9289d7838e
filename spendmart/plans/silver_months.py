"""Silver stored by month, to which a delivery is added without cleaning all of it again.

A new delivery changes the months it has transactions of. It may also change the median
age, and with it every month in which an age was missing. So beside silver there are the
cleaned records with their ages as delivered, by month, and the number of raw rows per
age and landing day. From these, the median and the months that change follow without reading any
earlier raw row."""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendmart.functions.parsing import parse_number
from spendmart.model import DEFAULT_PROFILE, SILVER_SCHEMA, schema_of
from spendmart.operators.cleaning import SILVER_FIELDS, clean_without_ages, with_ages_filled_in_distinct
from spendmart.operators.quantiles import median_from_counts
from spendmart.plans.silver import MissingAgesError
from spendmart.plans.sql_text import SILVER_ROWS_SQL
from spendmart.session import literal_table, new_work_dir
from spendmart.sources.raw import read_spend_raw, typed_scan

log = logging.getLogger("spendmart.silver")

RECORDS = schema_of(
    ", ".join(f"{f.name} {'double' if f.name in ('age', 'referral') else f.dataType.simpleString()}" for f in SILVER_SCHEMA if f.name in SILVER_FIELDS)
    + ", year int, month int"
)
AGES = schema_of("age double, n bigint, day date")
MONTHS = "year int, month int, rows_before bigint, rows_after bigint, changed boolean"
Month = tuple[int | None, int | None]


def _in_months(months: set[Month]) -> Column:
    """Rows of these months; prunes the stored partitions."""
    chosen = [F.col("year").eqNullSafe(F.lit(y)) & F.col("month").eqNullSafe(F.lit(m)) for y, m in sorted(months, key=str)]
    return reduce(Column.__or__, chosen, F.lit(False))


def _months(df: DataFrame) -> set[Month]:
    """The calendar months of the rows, which are few."""
    return {(r["year"], r["month"]) for r in df.select("year", "month").distinct().collect()}


def _sizes(df: DataFrame) -> dict[Month, int]:
    return {(r["year"], r["month"]): r["n"] for r in df.groupBy("year", "month").agg(F.count("*").alias("n")).collect()}


class MonthlySilver:
    """Silver by year and month of the transaction under ``folder``. Rows without a date
    have a month of their own (null, null)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str, schema: T.StructType) -> DataFrame:
        """A stored table; one without rows before the first delivery."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}").select(*schema.names)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return literal_table(self.spark, [], schema)

    def silver(self) -> DataFrame:
        return self.table("silver", SILVER_SCHEMA)

    def _replace(self, name: str, rows: DataFrame, *keys: str) -> None:
        """Replace the partitions that ``rows`` has; all others keep their files."""
        # A month too large for one file is split.
        spread = rows.hint("rebalance", *keys)
        spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(f"{self.folder}/{name}")

    def add(self, raw: DataFrame) -> DataFrame:
        """Add the rows of whole landing days and return a row per month stored
        afterwards: (year, month, rows_before, rows_after, changed).

        Silver then equals that of all rows added so far. All new rows are staged before
        the first stored file is touched, so a failure before leaves silver as it was. Then
        silver, the records and the age counts are written in this order; adding the
        same days again finishes what a stop left, and otherwise changes nothing."""
        staged = f"{self.folder}/_staging/{uuid.uuid4().hex[:12]}"

        def stage(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{staged}/{name}")
            return self.spark.read.schema(df.schema).parquet(f"{staged}/{name}")

        days = raw.select(parse_number("Age").alias("age"), F.to_date("landed_at").alias("day"))
        ages = stage("ages", days.where("age is not null").groupBy("age", "day").agg(F.count("*").alias("n")).select(*AGES.names))
        counted = self.table("ages", AGES)
        # A landing day counts once, however often it is added.
        together = counted.join(F.broadcast(ages.select("day").distinct()), "day", "left_anti").select(*AGES.names).union(ages)
        old, new = (median_from_counts(counts, "age", "n").first() for counts in (counted, together))
        if new is None:
            raise MissingAgesError("silver: no age is present to take a median")

        cleaned = clean_without_ages(typed_scan(raw), DEFAULT_PROFILE)
        delivered = stage("delivered", cleaned.distinct().withColumns({"year": F.year("transaction_date"), "month": F.month("transaction_date")}))
        records = self.table("records", RECORDS)
        known = records.where(_in_months(_months(delivered)))
        fresh = delivered.select(*RECORDS.names)
        if not known.isEmpty():
            fresh = stage("records", fresh.subtract(known))
        touched = _months(fresh)
        if old is None or old["median"] != new["median"]:
            touched |= _months(records.where("age is null"))

        current = self.silver()
        before = _sizes(current)
        whole = records.where(_in_months(touched)).union(fresh)
        rebuilt = stage("silver", with_ages_filled_in_distinct(whole.select(*SILVER_FIELDS), new["median"]).select(*SILVER_SCHEMA.names))
        sizes = _sizes(rebuilt)
        # New months have changed in any case; rows are compared only in those stored before.
        both = _in_months(touched & before.keys())
        sides = rebuilt.where(both).withColumn("side", F.lit(1)).union(current.where(both).withColumn("side", F.lit(-1)))
        changed = _months(sides.groupBy(*SILVER_SCHEMA.names).agg(F.sum("side").alias("more")).where("more <> 0"))
        changed |= sizes.keys() - before.keys()

        after = before | sizes
        if changed:
            self._replace("silver", rebuilt.where(_in_months(changed)), "year", "month")
        if touched:
            fresh.hint("rebalance", "year", "month").write.mode("append").partitionBy("year", "month").parquet(f"{self.folder}/records")
        self._replace("ages", ages, "day")
        log.info("silver: %d of %d months changed", len(changed), len(after))
        return literal_table(self.spark, [(*m, before.get(m, 0), n, m in changed) for m, n in after.items()], MONTHS)


def silver_month_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver by month from all landing days but the latest, then add that day; a
    row per month, with its rows before and after."""
    raw = read_spend_raw(spark, folder)
    store = MonthlySilver(spark, f"{new_work_dir(spark, 'silver-months')}/silver")
    day = F.to_date("landed_at")
    first, latest = raw.agg(F.min(day), F.max(day)).first()
    if first != latest:
        store.add(raw.where(day < F.lit(latest)))
    return store.add(raw.where(day == F.lit(latest)))


# DuckDB SQL for silver's rows per month before and after the latest landing day.
_DAY = "CAST(landed_at AS DATE)"
MONTHS_REFRESHED_SQL = f"""
WITH before AS (
  WITH spend_raw AS (SELECT * FROM main.spend_raw WHERE {_DAY} < (SELECT max({_DAY}) FROM main.spend_raw))
  SELECT * FROM ({SILVER_ROWS_SQL}) s
),
sides AS (
  SELECT *, 0 AS old, 1 AS new FROM ({SILVER_ROWS_SQL}) s UNION ALL SELECT *, 1, 0 FROM before
),
alike AS (SELECT * EXCLUDE (old, new), sum(old) AS old, sum(new) AS new FROM sides GROUP BY ALL)
SELECT year, month, CAST(sum(old) AS BIGINT) AS rows_before, CAST(sum(new) AS BIGINT) AS rows_after, bool_or(old <> new) AS changed
FROM alike GROUP BY year, month
"""
