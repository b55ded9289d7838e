"""The gold star as Parquet tables: one folder per table, appended to by loads.

A warehouse may sit on top of a read-only snapshot of the star (for example
a published copy): the snapshot is read in place, never copied, and every
row a load adds lands in the warehouse's own folders. Reading a table returns
snapshot rows plus appended rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendmart.model import DIMENSIONS, FACT_TABLE, GOLD_SCHEMAS, GOLD_TABLES
from spendmart.session import literal_table, run_concurrently
from spendmart.sources.raw import table_path


@dataclass
class Star:
    """The six gold tables as DataFrames."""

    fact: DataFrame
    dim_date: DataFrame
    dim_customer_profile: DataFrame
    dim_location: DataFrame
    dim_payment: DataFrame
    dim_segment: DataFrame

    def dimension(self, table: str) -> DataFrame:
        return getattr(self, table)

    def table(self, name: str) -> DataFrame:
        return self.fact if name == FACT_TABLE else self.dimension(name)

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Star":
        return cls(fact=tables[FACT_TABLE], **{d.table: tables[d.table] for d in DIMENSIONS})


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read a stored star from ``<folder>/<table>.parquet`` files."""
    return Star.from_tables(
        {
            name: spark.read.schema(GOLD_SCHEMAS[name]).parquet(table_path(folder, name))
            for name in GOLD_TABLES
        }
    )


class Warehouse:
    """Gold tables under ``root``, optionally layered over a read-only
    snapshot folder ``base`` holding ``<table>.parquet``.

    Create one with :meth:`create`, which declares the six tables (empty
    folders with their schema) so they can be read before the first load.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    @classmethod
    def create(cls, spark: SparkSession, root: str, base: str | None = None) -> "Warehouse":
        wh = cls(spark, root, base)

        def declare(name):
            # One empty partition: a single schema-only file per table.
            empty = literal_table(spark, [], GOLD_SCHEMAS[name]).coalesce(1)
            return lambda: empty.write.mode("append").parquet(wh.location(name))

        run_concurrently([declare(name) for name in GOLD_TABLES])
        return wh

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        paths = [self.location(name)]
        if self.base is not None:
            paths.insert(0, table_path(self.base, name))
        return self.spark.read.schema(GOLD_SCHEMAS[name]).parquet(*paths)

    def star(self) -> Star:
        return Star.from_tables({name: self.table(name) for name in GOLD_TABLES})

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table; their columns are put in table order."""
        columns = [f.name for f in GOLD_SCHEMAS[name].fields]
        rows.select(*columns).write.mode("append").parquet(self.location(name))

    def register_views(self, prefix: str = "") -> None:
        """Expose the six tables to Spark SQL as temporary views (snapshot and
        appended rows together), e.g. ``SELECT ... FROM fact_customer_spending``."""
        for name in GOLD_TABLES:
            self.table(name).createOrReplaceTempView(f"{prefix}{name}")

    def create_catalog_tables(self, database: str = "default") -> None:
        """Create the database if need be, and declare the six tables in it over their folders
        (``CREATE TABLE IF NOT EXISTS ... USING parquet LOCATION``). Only for a
        warehouse without a snapshot, whose folders hold every row."""
        if self.base is not None:
            raise ValueError("a warehouse layered over a snapshot is exposed with register_views()")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name in GOLD_TABLES:
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in GOLD_SCHEMAS[name].fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet "
                f"LOCATION '{self.location(name)}'"
            )

    def row_counts(self) -> dict[str, int]:
        return {name: self.table(name).count() for name in GOLD_TABLES}
