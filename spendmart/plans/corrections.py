"""Applying transactions that were delivered again with other values.

The insert-only load skips every stored transaction id. A correction load takes
each id's latest delivery as its current version and writes the star anew with it;
the rows it replaces are kept as history."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmart.functions.parsing import parse_integer
from spendmart.functions.text import is_missing
from spendmart.model import DEFAULT_PROFILE, DIMENSIONS, FACT_ROW_NAMES, FACT_TABLE
from spendmart.operators.cleaning import clean
from spendmart.operators.dimensions import with_keys_of
from spendmart.operators.quantiles import median_from_counts
from spendmart.plans.gold import GoldLoad, fact_rows, wide_view
from spendmart.plans.silver import MissingAgesError, raw_ages
from spendmart.session import new_work_dir
from spendmart.sources.raw import read_spend_raw, typed_scan
from spendmart.sources.warehouse import Star, Warehouse, read_star


def latest_deliveries(raw: DataFrame) -> DataFrame:
    """The raw records with an amount from each transaction id's latest file, by ``landed_at``
    and then ``source_file``, and their ``id`` as a number. Records without an id are left out."""
    records = raw.where(~is_missing("Amount_spent")).withColumn("id", parse_integer("Transaction_ID")).where("id is not null")
    latest = F.max(F.struct("landed_at", "source_file")).over(Window.partitionBy("id"))
    return records.withColumn("latest", latest).where("source_file = latest.source_file").drop("latest")


def correct_star(spark: SparkSession, star: Star, raw: DataFrame, target: str) -> DataFrame:
    """Write the corrected star to the new folder ``target``, and return its fact
    rows with their ``outcome``: replaced, added or kept.

    Beside the star are written ``history`` (the replaced rows), and in quarantine
    ``without_id`` (raw records) and ``conflicting`` (the fact rows of ids whose
    latest file holds two different ones; the star keeps what it had of them)."""

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{target}/{name}")
        return spark.read.schema(df.schema).parquet(f"{target}/{name}")

    written(raw.where(~is_missing("Amount_spent") & is_missing("Transaction_ID")), "quarantine/without_id")
    middle = median_from_counts(raw_ages(raw), "age", "n").first()
    if middle is None:
        raise MissingAgesError("corrections: no age is present to take a median")
    # The records lie together by id here: so stored ids are marked, and alike rows found, without moving them again.
    stored_ids = star.fact.select(F.col("transaction_id").alias("id"), F.lit(True).alias("stored")).distinct()
    latest = typed_scan(latest_deliveries(raw).join(stored_ids, "id", "left"), "id", "stored")
    silver = written(clean(latest.withColumn("Transaction_ID", F.col("id")), DEFAULT_PROFILE, middle["median"], "stored"), "silver")

    # Only ids on several silver rows can have two versions.
    repeated = written(silver.groupBy("transaction_id").count().where("count > 1").select("transaction_id"), "repeated_ids")
    versions = fact_rows(silver.join(repeated, "transaction_id", "left_semi"))
    several = versions.groupBy("transaction_id").count().where("count > 1").select("transaction_id")
    conflicting = written(versions.join(several, "transaction_id", "left_semi"), "quarantine/conflicting")

    def same(column: str) -> Column:
        return F.col(f"stored.{column}").eqNullSafe(F.col(f"current.{column}"))

    again = silver.where("stored")
    clear = fact_rows(again).join(conflicting, "transaction_id", "left_anti").alias("current")
    before = wide_view(replace(star, fact=with_keys_of(star.fact, again, ["transaction_id"]))).alias("stored")
    matched = before.join(clear, F.col("stored.transaction_id") == F.col("current.transaction_id"))
    history = written(matched.where(~reduce(Column.__and__, map(same, FACT_ROW_NAMES))).select("stored.*"), "history")

    warehouse = Warehouse.create(spark, f"{target}/star")
    for dim in DIMENSIONS:
        warehouse.append(dim.table, star.dimension(dim.table))
    kept = star.fact.join(history, "transaction_id", "left_anti")
    warehouse.append(FACT_TABLE, kept)
    # What is not in the fact now is either replaced or new.
    load = GoldLoad(warehouse, silver.join(conflicting, "transaction_id", "left_anti"), stored=True).run()

    replaced = history.select("transaction_id", F.lit("replaced").alias("changed"))
    loaded = load.staged_table(FACT_TABLE).join(replaced, "transaction_id", "left")
    loaded = loaded.withColumn("outcome", F.coalesce("changed", F.lit("added"))).drop("changed")
    rows = kept.withColumn("outcome", F.lit("kept")).unionByName(loaded)
    return wide_view(replace(warehouse.star(), fact=rows), "outcome")


def gold_correction_load(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the raw deliveries to the stored star, corrections included."""
    return correct_star(spark, read_star(spark, folder), read_spend_raw(spark, folder), new_work_dir(spark, "corrections"))
