"""Publishing the star in the session catalog, for analysts who query it by name.

The fact and the date dimension, which grows with it, are stored in buckets of their
date id. Queries that join or group by it then shuffle no fact row."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.model import DIM_DATE, FACT_TABLE, GOLD_SCHEMAS, GOLD_TABLES, TEXT_WIDTHS
from spendmart.session import new_work_dir, run_concurrently
from spendmart.sources.warehouse import Star, read_star


BUCKETED = (FACT_TABLE, DIM_DATE.table)


def publish_star(spark: SparkSession, star: Star, database: str, location: str, buckets: int | None = None) -> None:
    """Create the database and its six tables where they are absent, and add the
    rows of ``star`` whose id (the first column) their table lacks. Tables and rows
    that exist stay. Text longer than its column fails the write. ``location`` is
    the folder of a new database. New tables with date ids have as many ``buckets``, the
    session's shuffle partitions unless given: choose them so that one fits in a task's memory."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    widths = {(table, column): f"varchar({width})" for table, column, width in TEXT_WIDTHS}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")

    def publish(name: str) -> None:
        fields = GOLD_SCHEMAS[name].fields
        columns = ", ".join(f"{f.name} {widths.get((name, f.name), f.dataType.simpleString())}" for f in fields)
        clustered = f" CLUSTERED BY ({DIM_DATE.id_column}) INTO {buckets} BUCKETS" if name in BUCKETED else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet{clustered}")
        key = fields[0].name
        missing = star.table(name).join(spark.table(f"{database}.{name}").select(key), key, "left_anti")
        if name in BUCKETED:
            # Few tasks then write to a bucket, more of them to a large one.
            missing = missing.hint("rebalance", F.col(DIM_DATE.id_column))
        missing.select(*[f.name for f in fields]).write.insertInto(f"{database}.{name}")

    run_concurrently([lambda name=name: publish(name) for name in GOLD_TABLES])


def published_star(spark: SparkSession, database: str) -> Star:
    """The star as published in the database, for the business queries."""
    return Star.from_tables({name: spark.table(f"{database}.{name}") for name in GOLD_TABLES})


def described_tables(spark: SparkSession, database: str) -> DataFrame:
    """Every column of the published tables with its place, declared type and
    nulls, and the rows of its table."""

    def columns_of(name: str) -> DataFrame:
        types = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE {database}.{name}").collect()}
        table = spark.table(f"{database}.{name}")
        counts = table.agg(F.count("*").alias("rows"), F.struct(*[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns]).alias("nulls"))
        described = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(types[c].lower()).alias("data_type"),
                F.col("rows").alias("row_count"),
                F.col(f"nulls.{c}").alias("null_count"),
            )
            for position, c in enumerate(table.columns, start=1)
        ]
        return counts.select(F.inline(F.array(*described)))

    return reduce(DataFrame.unionByName, [columns_of(name) for name in GOLD_TABLES])


def star_catalog_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored star under a new database and describe its tables."""
    database = f"spend_{uuid.uuid4().hex[:12]}"
    publish_star(spark, read_star(spark, folder), database, new_work_dir(spark, "catalog"))
    return described_tables(spark, database)
