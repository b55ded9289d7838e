"""Jobs over the raw records: typed scan, landing, value mappings and
per-file quality counts. Each job takes the folder holding the raw table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from spendmart.functions.bands import age_group
from spendmart.functions.parsing import parse_number, parse_timestamp, to_cents
from spendmart.functions.text import is_missing, normalize_text, null_if_missing
from spendmart.model import RAW_SCHEMA
from spendmart.operators.cleaning import raw_age_median
from spendmart.plans.silver import silver_table
from spendmart.plans.sql_text import (
    TYPED_RAW_SQL,
    age_band,
    cents,
    missing,
    normalized,
    over_silver,
    parsed_ts,
    title_cased,
)
from spendmart.session import new_work_dir
from spendmart.sources.raw import read_delivered_csv, read_spend_raw, table_path, typed_scan

log = logging.getLogger("spendmart.raw")


def csv_scan(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Typed raw records: missing tokens to null, id to bigint, age,
    referral and amount to double; a non-numeric number field fails."""
    return typed_scan(read_spend_raw(spark, raw_folder))


def parsed_date_texts(raw: DataFrame) -> DataFrame:
    """Each distinct present date text with its parsed timestamp (or null)."""
    texts = raw.select(null_if_missing("Transaction_date").alias("date_text"))
    return texts.where(F.col("date_text").isNotNull()).distinct().select(
        "date_text", parse_timestamp("date_text").alias("parsed")
    )


def parse_timestamp_job(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Distinct raw date texts and the timestamps they parse to."""
    return parsed_date_texts(read_spend_raw(spark, raw_folder))


def _unpivot_text(raw: DataFrame, columns) -> DataFrame:
    return raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
        ).alias("kv")
    ).select("kv.column_name", "kv.raw_value")


def missing_to_unknown(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Raw gender, employment status, segment and referral values mapped to
    their silver values under the default fill and sentinel rules."""
    raw = read_spend_raw(spark, raw_folder)
    pairs = _unpivot_text(raw, ["Gender", "Employees_status", "Segment", "Referral"]).distinct()
    v, name = F.col("raw_value"), F.col("column_name")
    referral_digits = parse_number(v).cast("bigint").cast("string")
    silver_value = (
        F.when(name.isin("Gender", "Employees_status"), F.when(is_missing(v), F.lit("unknown")).otherwise(v))
        .when(
            name == "Segment",
            F.when(is_missing(v), F.lit(None).cast("string"))
            .when(v == F.lit("Missing"), F.lit("unknown"))
            .otherwise(v),
        )
        .when(name == "Referral", F.when(is_missing(v), F.lit("0")).otherwise(referral_digits))
    )
    return pairs.select("column_name", "raw_value", silver_value.alias("silver_value"))


def age_median_fill(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The exact median raw age that fills missing ages, with the number of
    present and missing ages and the rounded fill value."""
    typed = typed_scan(read_spend_raw(spark, raw_folder))
    present, median = raw_age_median(typed)
    counts = typed.agg(
        F.count("Age").alias("ages_present"),
        F.count_if(F.col("Age").isNull()).alias("ages_missing"),
    )
    median_col = F.lit(median).cast("double")
    return counts.select(
        median_col.alias("median_age"),
        "ages_present",
        "ages_missing",
        F.bround(median_col, 0).cast("bigint").alias("filled_age"),
    )


def age_bands(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Each distinct silver age with its band and number of silver rows."""
    silver = silver_table(spark, raw_folder)
    return (
        silver.groupBy("age")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("age", age_group("age").alias("age_group"), "rows")
    )


def money_cast(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Each distinct present amount text as the silver double and the gold cents."""
    raw = read_spend_raw(spark, raw_folder)
    texts = raw.select(null_if_missing("Amount_spent").alias("amount_text"))
    distinct = texts.where(F.col("amount_text").isNotNull()).distinct()
    amount = parse_number("amount_text")
    return distinct.select("amount_text", amount.alias("amount"), to_cents(amount).alias("amount_cents"))


NORMALIZED_TEXT_FIELDS = [
    "Gender",
    "Marital_status",
    "State_names",
    "Segment",
    "Employees_status",
    "Payment_method",
]


def normalize_text_job(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Each distinct present categorical text with its normalised form
    (state names also title-cased)."""
    raw = read_spend_raw(spark, raw_folder)
    pairs = _unpivot_text(raw, NORMALIZED_TEXT_FIELDS)
    pairs = pairs.where(~is_missing("raw_value")).distinct()
    v = F.col("raw_value")
    normalized = F.when(F.col("column_name") == "State_names", normalize_text(v, title=True)).otherwise(
        normalize_text(v)
    )
    return pairs.select("column_name", "raw_value", normalized.alias("normalized"))


def drop_invalid_dates(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Per delivered file, rows with an amount that the extended profile drops
    for a missing or an unparsable date."""
    raw = read_spend_raw(spark, raw_folder)
    with_amount = raw.where(~is_missing("Amount_spent"))
    date_missing = is_missing("Transaction_date")
    unparsable = ~date_missing & parse_timestamp("Transaction_date").isNull()
    per_file = with_amount.groupBy("source_file").agg(
        F.count_if(date_missing).alias("missing_dates"),
        F.count_if(unparsable).alias("unparsable_dates"),
    )
    return per_file.where((F.col("missing_dates") > 0) | (F.col("unparsable_dates") > 0))


class SourceMissingError(FileNotFoundError):
    """The delivered source to land does not exist."""


def land_bronze(spark: SparkSession, source: str, bronze_path: str, fmt: str = "parquet") -> DataFrame:
    """Land delivered raw records unchanged into the bronze table.

    ``fmt="parquet"`` lands a raw record table (text fields plus lineage);
    ``fmt="csv"`` lands delivered CSV files with the delivering file as
    lineage and malformed lines kept in ``_corrupt_record``. Field text is
    never trimmed, re-cased or tokenised. Landing replaces the previous bronze
    copy. Fails when the source is missing.
    """
    try:
        if fmt == "csv":
            records = read_delivered_csv(spark, source)
        else:
            records = spark.read.schema(RAW_SCHEMA).parquet(source)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            raise SourceMissingError(f"bronze: source not found: {source}") from err
        raise
    records.write.mode("overwrite").parquet(bronze_path)
    bronze = spark.read.schema(records.schema).parquet(bronze_path)
    log.info(
        "bronze landed: %d rows, %d columns: %s",
        bronze.count(),
        len(bronze.columns),
        ",".join(bronze.columns),
    )
    return bronze


def bronze_land(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Land the raw record table of ``raw_folder`` into a fresh bronze folder."""
    bronze_path = f"{new_work_dir(spark, 'bronze')}/bronze"
    return land_bronze(spark, table_path(raw_folder, "spend_raw"), bronze_path)


def table_shape(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Row count, column count and column names of bronze and of silver."""
    bronze = bronze_land(spark, raw_folder)
    silver = silver_table(spark, raw_folder)

    def shape(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).alias("column_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
        )

    return shape("bronze", bronze).unionByName(shape("silver", silver))



# DuckDB SQL stating what the raw-record jobs return.

TYPED_SCAN_SQL = TYPED_RAW_SQL

PARSED_DATE_TEXTS_SQL = f"""
SELECT date_text, {parsed_ts('date_text')} AS parsed
FROM (SELECT DISTINCT Transaction_date AS date_text FROM spend_raw WHERE NOT {missing('Transaction_date')}) t
"""

MISSING_TO_UNKNOWN_SQL = f"""
SELECT DISTINCT 'Gender' AS column_name, Gender AS raw_value,
       CASE WHEN {missing('Gender')} THEN 'unknown' ELSE Gender END AS silver_value FROM spend_raw
UNION ALL
SELECT DISTINCT 'Employees_status', Employees_status,
       CASE WHEN {missing('Employees_status')} THEN 'unknown' ELSE Employees_status END FROM spend_raw
UNION ALL
SELECT DISTINCT 'Segment', Segment,
       CASE WHEN {missing('Segment')} THEN NULL WHEN Segment = 'Missing' THEN 'unknown' ELSE Segment END FROM spend_raw
UNION ALL
SELECT DISTINCT 'Referral', Referral,
       CASE WHEN {missing('Referral')} THEN '0' ELSE CAST(CAST(trunc(CAST(Referral AS DOUBLE)) AS BIGINT) AS VARCHAR) END
FROM spend_raw
"""

AGE_MEDIAN_FILL_SQL = f"""
WITH typed AS ({TYPED_RAW_SQL})
SELECT median(Age) AS median_age, CAST(count(Age) AS BIGINT) AS ages_present,
       CAST(count(*) - count(Age) AS BIGINT) AS ages_missing,
       CAST(round_even(median(Age), 0) AS BIGINT) AS filled_age
FROM typed
"""

AGE_BANDS_SQL = over_silver(
    f"SELECT age, {age_band('age')} AS age_group, CAST(count(*) AS BIGINT) AS rows FROM silver GROUP BY age"
)

MONEY_CAST_SQL = f"""
SELECT amount_text, CAST(amount_text AS DOUBLE) AS amount, {cents('CAST(amount_text AS DOUBLE)')} AS amount_cents
FROM (SELECT DISTINCT Amount_spent AS amount_text FROM spend_raw WHERE NOT {missing('Amount_spent')}) t
"""

NORMALIZED_TEXT_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS raw_value, "
    f"{title_cased(normalized(c)) if c == 'State_names' else normalized(c)} AS normalized "
    f"FROM spend_raw WHERE NOT {missing(c)}"
    for c in NORMALIZED_TEXT_FIELDS
)

INVALID_DATES_BY_FILE_SQL = f"""
SELECT source_file,
       CAST(count(*) FILTER (WHERE {missing('Transaction_date')}) AS BIGINT) AS missing_dates,
       CAST(count(*) FILTER (WHERE NOT {missing('Transaction_date')} AND {parsed_ts('Transaction_date')} IS NULL)
            AS BIGINT) AS unparsable_dates
FROM spend_raw
WHERE NOT {missing('Amount_spent')}
GROUP BY source_file
HAVING missing_dates > 0 OR unparsable_dates > 0
"""

BRONZE_ROWS_SQL = "SELECT * FROM spend_raw"

TABLE_SHAPE_SQL = over_silver(
    """
SELECT 'bronze' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 13 AS column_count,
       'Transaction_ID,Transaction_date,Gender,Age,Marital_status,State_names,Segment,Employees_status,'
       || 'Payment_method,Referral,Amount_spent,source_file,landed_at' AS column_names
FROM spend_raw
UNION ALL
SELECT 'silver', CAST(count(*) AS BIGINT), 15,
       'transaction_id,transaction_date,gender,age,marital_status,state_name,segment,employee_status,'
       || 'payment_method,referral,amount_spent,year,month,day,quarter'
FROM silver
"""
)
