"""Raw transaction records: delivered CSV files or the raw record table, and
the typed scan that recognises missing values and parses numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendmart.functions.parsing import parse_integer, parse_number
from spendmart.functions.text import null_if_missing
from spendmart.model import DECIMAL_FIELDS, INTEGER_FIELDS, RAW_FIELDS, RAW_SCHEMA
from spendmart.sources.delivered import delivered_records

CORRUPT_COLUMN = "_corrupt_record"


def table_path(folder: str, name: str) -> str:
    """Location of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored Parquet table, with a declared schema when given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def read_spend_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw record table: eleven delivered text fields plus lineage."""
    return read_table(spark, folder, "spend_raw", RAW_SCHEMA)


def read_delivered_csv(spark: SparkSession, path: str, landed_at=None) -> DataFrame:
    """Read delivered CSV files as text, each field by its name in the file's header.

    ``_corrupt_record`` holds the raw text of a record that doesn't have a field
    for each column, and of every record in a file without the header; the latter
    have no fields. ``source_file`` is the delivering file; ``landed_at`` is the given
    arrival time or the file's modification time. A file is read by one task, as a
    line break may lie within a field: deliver much data as many files.
    """
    arrival = (
        F.lit(landed_at).cast("timestamp_ntz")
        if landed_at is not None
        else F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    )
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("source_file"), arrival.alias("landed_at"), F.col("value").alias("content")
    )
    records = delivered_records(files)
    whole = F.col("has_header") & (F.col("fields") == len(RAW_FIELDS)) & ~F.col("open_quote")
    return records.select(*RAW_FIELDS, "source_file", "landed_at", F.when(~whole, F.col("record")).alias(CORRUPT_COLUMN))


def whole_records(raw: DataFrame) -> DataFrame:
    """``raw``, failing at a delivered record that has more fields than columns, a
    quote that isn't closed or a file without a header: its values stand in wrong columns or in none."""
    if CORRUPT_COLUMN not in raw.columns:
        return raw
    line = F.col(CORRUPT_COLUMN)
    outside_quotes = F.regexp_replace(line, '"[^"]*"', "")
    broken = F.contains(outside_quotes, F.lit('"')) | (F.regexp_count(outside_quotes, F.lit(",")) >= len(RAW_FIELDS))
    broken |= F.coalesce(*RAW_FIELDS).isNull()
    failure = F.raise_error(F.concat(F.lit("a delivered line can't be split into its fields: "), line)).cast("boolean")
    return raw.where(F.when(line.isNotNull() & broken, failure).otherwise(True))


def typed_scan(raw: DataFrame, *kept: str) -> DataFrame:
    """Typed view of raw records: missing tokens become null, the id becomes
    bigint and age, referral and amount become doubles.

    A present numeric field that is not a number fails the query. Other
    fields keep their exact text; lineage columns are dropped, but for those ``kept``.
    """
    cols = list(kept)
    for name in RAW_FIELDS:
        if name in INTEGER_FIELDS:
            cols.append(parse_integer(name).alias(name))
        elif name in DECIMAL_FIELDS:
            cols.append(parse_number(name).alias(name))
        else:
            cols.append(null_if_missing(name).alias(name))
    return raw.select(*cols)
