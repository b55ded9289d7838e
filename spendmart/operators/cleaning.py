"""Cleaning steps from raw records to silver rows. Each step is a
``DataFrame -> DataFrame`` function, composed by :func:`clean` in the order
the cleaning rules require."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.parsing import parse_timestamp
from spendmart.functions.text import normalize_text
from spendmart.model import RAW_FIELDS, SILVER_NAMES, CleaningProfile
from spendmart.operators.quantiles import exact_median

SILVER_FIELDS = [SILVER_NAMES[name] for name in RAW_FIELDS]


def rename_columns(df: DataFrame, mapping: dict[str, str] = SILVER_NAMES) -> DataFrame:
    """Rename delivered columns to silver names with an explicit map."""
    return df.withColumnsRenamed(mapping)


def parse_dates(df: DataFrame, column: str = "transaction_date") -> DataFrame:
    """Parse the transaction date text; other shapes become null, rows stay."""
    return df.withColumn(column, parse_timestamp(column))


def normalize_columns(df: DataFrame, columns, title_columns=()) -> DataFrame:
    """Trim, collapse spaces and null empty text; title-case ``title_columns``."""
    return df.withColumns({c: normalize_text(c, title=c in title_columns) for c in columns})


def replace_sentinels(df: DataFrame, replacements: dict) -> DataFrame:
    """Replace whole values exactly (case-sensitive); nulls are untouched."""
    return df.withColumns(
        {
            c: F.when(F.col(c) == F.lit(old), F.lit(new)).otherwise(F.col(c))
            for c, (old, new) in replacements.items()
        }
    )


def fill_values(df: DataFrame, values: dict) -> DataFrame:
    """Fill nulls of each column with a constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def raw_age_median(typed_raw: DataFrame, column: str = "Age") -> tuple[int, float | None]:
    """Exact median of the present raw ages, repeated rows and rows without an
    amount included. Returns ``(ages_present, median)``."""
    return exact_median(typed_raw, column)


def finalize_types(df: DataFrame) -> DataFrame:
    """Final silver typing: age rounds half to even, referral truncates toward
    zero; a row without transaction id fails the query."""
    missing_id = F.raise_error(F.lit("silver: a kept row has no transaction_id"))
    return df.withColumns(
        {
            "transaction_id": F.when(F.col("transaction_id").isNull(), missing_id).otherwise(
                F.col("transaction_id")
            ),
            "age": F.bround("age", 0).cast("bigint"),
            "referral": F.col("referral").cast("bigint"),
            "amount_spent": F.col("amount_spent").cast("double"),
        }
    )


def add_date_parts(df: DataFrame, column: str = "transaction_date") -> DataFrame:
    """Year, month, day of month and quarter of the transaction date."""
    ts = F.col(column)
    return df.withColumns(
        {
            "year": F.year(ts),
            "month": F.month(ts),
            "day": F.dayofmonth(ts),
            "quarter": F.quarter(ts),
        }
    )


def clean(typed_raw: DataFrame, profile: CleaningProfile, median_age: float, *kept: str) -> DataFrame:
    """Raw typed records (see ``typed_scan``) to silver rows, with the columns ``kept``.

    Order matters: the median is taken by the caller before any row is
    dropped; deduplication runs after the fills, so rows that become equal
    collapse, and before age is rounded, so silver can hold identical rows.
    """
    return with_ages_filled(clean_without_ages(typed_raw, profile, *kept), median_age)


def clean_without_ages(typed_raw: DataFrame, profile: CleaningProfile, *kept: str) -> DataFrame:
    """The steps that each record can take alone: all but the filling of missing ages."""
    df = rename_columns(typed_raw.select(*RAW_FIELDS, *kept))
    df = parse_dates(df)
    if profile.normalize_columns:
        df = normalize_columns(df, profile.normalize_columns, profile.title_case_columns)
    df = replace_sentinels(df, profile.sentinel_replacements)
    fills = {c: "unknown" for c in profile.unknown_fill_columns}
    fills.update({c: 0.0 for c in profile.zero_fill_columns})
    df = fill_values(df, fills)
    if profile.drop_missing_dates:
        df = df.where(F.col("transaction_date").isNotNull())
    return df.where(F.col("amount_spent").isNotNull())


def with_ages_filled(records: DataFrame, median_age: float) -> DataFrame:
    """Silver rows from records cleaned but for their missing ages."""
    return _finished(fill_values(records, {"age": float(median_age)}).distinct())


def with_ages_filled_in_distinct(records: DataFrame, median_age: float) -> DataFrame:
    """As :func:`with_ages_filled`, for records of which no two are alike. Then only those
    that get the median, and those that have it already, can become alike."""
    median = F.lit(float(median_age))
    others = _finished(records.where(F.col("age") != median))
    return with_ages_filled(records.where(F.col("age").isNull() | (F.col("age") == median)), median_age).unionByName(others)


def _finished(records: DataFrame) -> DataFrame:
    return add_date_parts(finalize_types(records))
