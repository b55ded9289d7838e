"""From delivered CSV files to the stored star, with broken records set aside."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.functions.parsing import is_malformed
from spendmart.functions.text import is_missing
from spendmart.model import DECIMAL_FIELDS, FACT_TABLE, INTEGER_FIELDS, RAW_FIELDS
from spendmart.plans.gold import GoldLoad, wide_view
from spendmart.plans.silver import run_silver
from spendmart.session import new_work_dir, run_concurrently
from spendmart.sources.delivered import delivered_records, with_records
from spendmart.sources.raw import read_table
from spendmart.sources.warehouse import Warehouse

log = logging.getLogger("spendmart.csv")


def rejection_reason() -> Column:
    """Why a delivered record can't reach silver; null if it can."""
    reason = (
        F.when(~F.col("has_header"), "file without a header")
        .when(F.col("open_quote"), "quote not closed")
        .when(F.col("fields") > len(RAW_FIELDS), "more fields than the header")
    )
    for name in INTEGER_FIELDS + DECIMAL_FIELDS:
        reason = reason.when(is_malformed(name, integer=name in INTEGER_FIELDS), f"{name} is not a number")
    return reason.when(is_missing("Transaction_ID") & ~is_missing("Amount_spent"), "amount without an id")


def land_csv_files(files: DataFrame, folder: str) -> DataFrame:
    """Split ``files`` (source_file, landed_at, content) into records and write three
    tables under ``folder``: ``bronze`` with the sound ones and the file each came
    from, ``quarantine`` with the raw text, file and reason of the others, and
    ``files_without_header`` with their number of records. Returns bronze."""
    spark = files.sparkSession
    # Splitting the texts is the costly part, so all records are written once before they part.
    checked = delivered_records(files).withColumn("reason", rejection_reason())
    checked = checked.select(*RAW_FIELDS, "source_file", "landed_at", F.when(F.col("reason").isNotNull(), F.col("record")).alias("record"), "reason")
    checked.write.mode("overwrite").parquet(f"{folder}/_records")
    records = spark.read.schema(checked.schema).parquet(f"{folder}/_records")
    bronze = records.where("reason is null").select(*RAW_FIELDS, "source_file", "landed_at")
    quarantine = records.where("reason is not null").select("source_file", "landed_at", "record", "reason")
    headerless = with_records(files).where("places is null").select("source_file", "landed_at", F.size("records").alias("records"))
    tables = {"bronze": bronze, "quarantine": quarantine, "files_without_header": headerless}
    run_concurrently([lambda n=n, t=t: t.write.mode("overwrite").parquet(f"{folder}/{n}") for n, t in tables.items()])

    names = [r["source_file"] for r in spark.read.parquet(f"{folder}/files_without_header").limit(20).collect()]
    if names:
        log.warning("set aside whole files without a header, first of them: %s", ", ".join(names))
    return spark.read.schema(bronze.schema).parquet(f"{folder}/bronze")


def refresh_from_csv(files: DataFrame, warehouse: Warehouse, folder: str) -> GoldLoad:
    """Land ``files``, build silver from their sound records and load it into the
    warehouse; all tables but the star's are written under ``folder``."""
    bronze = land_csv_files(files, folder)
    silver = run_silver(files.sparkSession, bronze, f"{folder}/silver")
    return GoldLoad(warehouse, silver, stored=True).run()


def csv_delivery_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Take the delivered CSV files into the stored star; the fact rows that they add,
    read through the dimensions."""
    work = new_work_dir(spark, "csv-refresh")
    warehouse = Warehouse.create(spark, f"{work}/warehouse", base=folder)
    load = refresh_from_csv(read_table(spark, folder, "delivery_csv"), warehouse, work)
    star = warehouse.star()
    star.fact = load.staged_table(FACT_TABLE)
    return wide_view(star)
