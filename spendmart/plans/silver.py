"""Silver layer: raw records cleaned, typed, deduplicated and enriched.

The silver job reads the raw table, takes the exact median age over every raw
row, applies the cleaning profile in order and replaces the silver Parquet
table. Downstream jobs read the written table, which cuts lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from spendmart.functions.parsing import parse_number
from spendmart.model import DEFAULT_PROFILE, EXTENDED_PROFILE, SILVER_SCHEMA, CleaningProfile
from spendmart.operators.cleaning import clean
from spendmart.operators.quantiles import median_from_counts
from spendmart.plans.sql_text import SILVER_EXTENDED_ROWS_SQL, SILVER_ROWS_SQL
from spendmart.session import application_id, new_work_dir
from spendmart.sources.raw import read_spend_raw, typed_scan, whole_records

log = logging.getLogger("spendmart.silver")

# Silver tables written in this process, by (application, raw folder, profile):
# the state of the raw files they were built from, and where they are.
_written: dict[tuple[str, str, str], tuple[Row, str]] = {}


class MissingAgesError(ValueError):
    """No raw age is present, so there is no median to fill ages with."""


def raw_ages(records: DataFrame) -> DataFrame:
    """Ages in raw records and how often each comes. They have few texts, so these are
    counted first and only then parsed."""
    texts = records.groupBy("Age").agg(F.count(F.lit(1)).alias("n"))
    return texts.select(parse_number("Age").alias("age"), "n")


def build_silver(raw: DataFrame, profile: CleaningProfile = DEFAULT_PROFILE) -> DataFrame:
    """Lazy silver rows from raw records (lineage columns are ignored).

    Runs one job to take the exact median of the raw ages; fails when no age
    is present, or when a delivered CSV line can't be split into its fields.
    """
    records = whole_records(raw)
    middle = median_from_counts(raw_ages(records), "age", "n").first()
    if middle is None:
        raise MissingAgesError("silver: no age is present to take a median")
    return clean(typed_scan(records), profile, middle["median"]).select(*[f.name for f in SILVER_SCHEMA.fields])


def build_silver_of_each(raw: DataFrame, profile: CleaningProfile = DEFAULT_PROFILE) -> DataFrame:
    """Lazy silver rows of several deliveries, told apart by the column ``delivery``. Each
    is cleaned as :func:`build_silver` cleans it alone, with its own median age."""
    typed = typed_scan(whole_records(raw), "delivery")
    ages = typed.groupBy("delivery", F.col("Age").alias("age")).agg(F.count(F.lit(1)).alias("n"))
    medians = median_from_counts(ages, "age", "n", ["delivery"]).select("delivery", "median")
    if not raw.select("delivery").distinct().join(medians, "delivery", "left_anti").isEmpty():
        raise MissingAgesError("silver: a delivery has no age to take a median")
    filled = typed.join(F.broadcast(medians), "delivery").withColumn("Age", F.coalesce("Age", "median"))
    # No age is missing any more, so the median given here fills none.
    return clean(filled, profile, 0.0, "delivery").select("delivery", *SILVER_SCHEMA.names)


def write_silver(silver: DataFrame, path: str) -> DataFrame:
    """Replace the silver table at ``path`` and return it read back."""
    silver.write.mode("overwrite").parquet(path)
    written = silver.sparkSession.read.schema(SILVER_SCHEMA).parquet(path)
    log.info("silver written to %s", path)
    return written


def run_silver(spark: SparkSession, raw: DataFrame, path: str, profile: CleaningProfile = DEFAULT_PROFILE) -> DataFrame:
    """The silver job: build, replace the table, report the final row count."""
    written = write_silver(build_silver(raw, profile), path)
    log.info("silver rows: %d", written.count())
    return written


def raw_state(spark: SparkSession, raw_folder: str) -> Row:
    """Summary of the raw table's files: it changes when a file is added, taken
    away or replaced. Reads no column of the table."""
    fields = ("file_path", "file_size", "file_modification_time")
    files = read_spend_raw(spark, raw_folder).groupBy(*[F.col(f"_metadata.{f}").alias(f) for f in fields]).count()
    return files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()


def silver_location(
    spark: SparkSession, raw_folder: str, profile: CleaningProfile = DEFAULT_PROFILE, rebuild: bool = False
) -> str:
    """Folder of the silver table for the raw table in ``raw_folder``. A table
    built earlier in this application is used again while the raw files are the
    same, unless ``rebuild`` is set."""
    key, state = (application_id(spark), raw_folder, profile.name), raw_state(spark, raw_folder)
    built_from, path = _written.get(key, (None, ""))
    if rebuild or built_from != state:
        path = f"{new_work_dir(spark, 'silver-' + profile.name)}/silver"
        run_silver(spark, read_spend_raw(spark, raw_folder), path, profile)
        _written[key] = (state, path)
    return path


def silver_table(spark: SparkSession, raw_folder: str, profile: CleaningProfile = DEFAULT_PROFILE) -> DataFrame:
    """Silver for the raw table in ``raw_folder`` (see :func:`silver_location`);
    rebuilt if the written table has gone."""
    path = silver_location(spark, raw_folder, profile)
    try:
        return spark.read.schema(SILVER_SCHEMA).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        _written.pop((application_id(spark), raw_folder, profile.name), None)
        return spark.read.schema(SILVER_SCHEMA).parquet(silver_location(spark, raw_folder, profile))


def silver_build(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Silver under the default cleaning profile, built anew."""
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_location(spark, raw_folder, DEFAULT_PROFILE, rebuild=True))


def silver_build_extended(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Silver under the extended profile: normalised text, more ``unknown``
    fills and no rows without a valid date; built anew."""
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_location(spark, raw_folder, EXTENDED_PROFILE, rebuild=True))


# DuckDB SQL for the silver rows under each profile.
SILVER_DEFAULT_SQL = SILVER_ROWS_SQL
SILVER_EXTENDED_SQL = SILVER_EXTENDED_ROWS_SQL
