"""Taking back what the load of a landing day added to the star."""

from __future__ import annotations

import logging
import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.functions.parsing import parse_integer, parse_number
from spendmart.functions.text import is_missing
from spendmart.model import DEFAULT_PROFILE, DIMENSIONS, FACT_TABLE, SILVER_SCHEMA
from spendmart.operators.cleaning import clean
from spendmart.operators.quantiles import median_from_counts
from spendmart.plans.gold import GoldLoad, staged_in_order, wide_view
from spendmart.plans.replay import DAILY_LOADS_SQL, landing_days, silver_of_days
from spendmart.session import new_work_dir
from spendmart.sources.load_log import LoggedWarehouse
from spendmart.sources.raw import read_spend_raw, typed_scan

log = logging.getLogger("spendmart.withdrawal")


def load_days(raw: DataFrame, warehouse: LoggedWarehouse) -> None:
    """One load per landing day, in day order, each cleaned alone. Days that the log
    has are passed over, so a stopped run is finished by running it again."""
    new = [day for day in landing_days(raw) if str(day) not in warehouse.loads()]
    for days, loads in staged_in_order(warehouse, new, partial(silver_of_days, raw), apart=True):
        warehouse.add_loads({day: loads.of(day).added_folders() for day in map(str, days)})


def _delivered_again(raw: DataFrame, removed: DataFrame, days: list[str]) -> DataFrame:
    """For each removed transaction that one of the later ``days`` also delivered with
    an amount, the earliest of them: (transaction_id, day)."""
    landed = F.to_date("landed_at").cast("string")
    later = raw.where(landed.isin(days) & ~is_missing("Amount_spent"))
    found = later.select(parse_integer("Transaction_ID").alias("transaction_id"), landed.alias("day"))
    return found.join(removed, "transaction_id", "left_semi").groupBy("transaction_id").agg(F.min("day").alias("day"))


def _cleaned_by_day(raw: DataFrame, chosen: DataFrame) -> DataFrame:
    """Silver rows of the ``chosen`` transactions (transaction_id, day), each from that
    day's rows, with missing ages filled as that day's own load does."""
    dated = raw.withColumn("day", F.to_date("landed_at").cast("string"))
    of_days = dated.join(F.broadcast(chosen.select("day").distinct()), "day", "left_semi")
    ages = of_days.groupBy("day", parse_number("Age").alias("age")).agg(F.count("*").alias("n"))
    medians = median_from_counts(ages, "age", "n", ["day"]).select("day", "median")
    wanted = chosen.withColumnRenamed("transaction_id", "number")
    rows = of_days.withColumn("number", parse_integer("Transaction_ID")).join(wanted, ["number", "day"], "left_semi")
    filled = F.when(is_missing("Age"), F.col("median").cast("string")).otherwise(F.col("Age"))
    typed = typed_scan(rows.join(F.broadcast(medians), "day").withColumn("Age", filled))
    # No age is missing any more, so the median given here fills none.
    return clean(typed, DEFAULT_PROFILE, 0.0).select(*SILVER_SCHEMA.names)


def withdraw_day(warehouse: LoggedWarehouse, raw: DataFrame, day: date) -> None:
    """Take back what the load of ``day`` added, as if its rows had never come.

    Transactions that later days delivered again, with an amount, come from the
    earliest of them. Members that only withdrawn days brought in and no fact row uses
    go; all others keep their ids. All of this is one entry in the log, so a
    withdrawal that was stopped has changed nothing and can be run again, and one of
    a withdrawn or unknown day does nothing."""
    name, spark = str(day), warehouse.spark
    if not warehouse.loads().get(name):
        return
    taken = warehouse.folders(FACT_TABLE, name)
    changes = [(name, FACT_TABLE, folder, False) for folder in taken] + [(name, "", "", False)]
    rest, used = warehouse.without(taken), warehouse.folders(FACT_TABLE)
    used = [folder for folder in used if folder not in taken]
    own = {dim.table: [(name, f) for f in warehouse.folders(dim.table, name)] for dim in DIMENSIONS}
    for load, live in warehouse.loads().items():
        if not live:
            for dim in DIMENSIONS:
                own[dim.table] += [(load, f) for f in warehouse.folders(dim.table, load)]

    work = f"{warehouse.root}/_staging/without-{name}-{uuid.uuid4().hex[:12]}"
    later = [load for load, live in warehouse.loads().items() if live and load > name]
    if taken and later:
        removed = warehouse.rows(FACT_TABLE, taken).select("transaction_id")
        _delivered_again(raw, removed, later).write.parquet(f"{work}/again")
        again = spark.read.parquet(f"{work}/again")
        load = GoldLoad(rest, _cleaned_by_day(raw, again))
        load.validate()
        # Each row now belongs to the day that it comes from.
        load.staged_table(FACT_TABLE).join(again, "transaction_id").write.partitionBy("day").parquet(f"{work}/facts")
        for row in spark.read.parquet(f"{work}/again").select("day").distinct().collect():
            used.append(f"{work}/facts/day={row['day']}")
            changes.append((row["day"], FACT_TABLE, used[-1], True))
        for dim in DIMENSIONS:
            if load.rows_added()[dim.table]:
                own[dim.table].append((name, f"{load.stage_root}/{dim.table}"))

    facts = warehouse.rows(FACT_TABLE, [warehouse.location(FACT_TABLE), *used])
    for dim in DIMENSIONS:
        if own[dim.table]:
            # Members of these loads can only be used by rows that loads added.
            members = warehouse.rows(dim.table, [folder for _, folder in own[dim.table]])
            ids = facts.select(F.col(dim.fact_column).alias(dim.id_column)).distinct()
            members.join(ids, dim.id_column, "left_semi").write.parquet(f"{work}/{dim.table}")
            changes += [(load, dim.table, folder, False) for load, folder in own[dim.table]]
            changes.append((name, dim.table, f"{work}/{dim.table}", True))
    warehouse.record(changes)
    log.info("withdrew the load of %s", name)


def delivery_withdrawal(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    """Load the landing days one by one, then withdraw one of them, the earliest unless
    told otherwise; every fact row afterwards, read through the dimensions."""
    raw = read_spend_raw(spark, folder)
    warehouse = LoggedWarehouse.create(spark, new_work_dir(spark, "withdrawal"), base=folder)
    load_days(raw, warehouse)
    first = raw.agg(F.min("landed_at").alias("first")).first()["first"]
    if day or first:
        withdraw_day(warehouse, raw, day or first.date())
    return wide_view(warehouse.star())


# DuckDB SQL for the fact rows as if the earliest landing day had never come.
WITHOUT_FIRST_DAY_SQL = f"""
WITH spend_raw AS (
  SELECT * FROM main.spend_raw WHERE CAST(landed_at AS DATE) > (SELECT min(CAST(landed_at AS DATE)) FROM main.spend_raw)
)
SELECT * FROM ({DAILY_LOADS_SQL}) loaded
"""
