"""Categorical values that may be misspellings of a more frequent one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.functions.text import null_if_missing
from spendmart.operators.similarity import pairs_within_edits
from spendmart.plans.quality import canonical_state
from spendmart.session import new_work_dir
from spendmart.sources.raw import read_spend_raw

CATEGORIES = ["Gender", "Marital_status", "State_names", "Segment", "Employees_status", "Payment_method"]


def likely_misspellings(raw: DataFrame, columns: list[str], folder: str, max_edits: int = 2) -> DataFrame:
    """Pairs of values of a column that are at most ``max_edits`` characters apart: the
    one on fewer rows as ``value``, the other as ``likely_meant``. On as many rows, the later in
    code-point order is ``value``. Values are compared without regard to case, outer and repeated white
    space and the way accents are encoded. The distinct values are kept under ``folder``."""
    fields = F.array(*[F.struct(F.lit(c).alias("column_name"), null_if_missing(c).alias("text")) for c in columns])
    texts = raw.select(F.inline(fields)).where("text is not null").groupBy("column_name", "text").agg(F.count("*").alias("rows"))
    forms = texts.select("column_name", canonical_state(F.col("text")).alias("form"), "rows").where("form <> ''")
    forms.groupBy("column_name", "form").agg(F.sum("rows").alias("rows")).write.mode("overwrite").parquet(f"{folder}/forms")
    counted = raw.sparkSession.read.parquet(f"{folder}/forms")

    pairs = pairs_within_edits(counted, "form", ["column_name"], max_edits)
    for side in "ab":
        pairs = pairs.join(counted.select("column_name", F.col("form").alias(side), F.col("rows").alias(f"{side}_rows")), ["column_name", side])
    a, b = (F.struct(F.col(side).alias("form"), F.col(f"{side}_rows").alias("rows")) for side in "ab")
    first_rarer = F.col("a_rows") < F.col("b_rows")
    sides = pairs.select("column_name", "edits", F.when(first_rarer, a).otherwise(b).alias("rarer"), F.when(first_rarer, b).otherwise(a).alias("other"))
    return sides.select(
        "column_name",
        F.col("rarer.form").alias("value"),
        F.col("other.form").alias("likely_meant"),
        "edits",
        F.col("rarer.rows").alias("value_rows"),
        F.col("other.rows").alias("meant_rows"),
    )


def misspelt_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the raw records' categorical fields that may be misspelt."""
    return likely_misspellings(read_spend_raw(spark, folder), CATEGORIES, new_work_dir(spark, "misspellings"))
