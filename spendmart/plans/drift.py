"""Shifts in what is delivered: each file's values against everything before it.

A delivery is read once, for its profile: the rows of each text value, and for each
number column a KLL sketch of its values. Profiles are kept in a table. Those of
earlier deliveries add up and merge, so their rows aren't read again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmart.functions.parsing import parse_number
from spendmart.functions.text import null_if_missing
from spendmart.model import schema_of
from spendmart.session import literal_table, new_work_dir
from spendmart.sources.raw import read_spend_raw

NUMBER_COLUMNS = ["Age", "Referral", "Amount_spent"]
TEXT_COLUMNS = ["Gender", "Marital_status", "State_names", "Segment", "Employees_status", "Payment_method"]

#: Size of a sketch: shares read from it are off by 0.0014 at most in 99 of 100 cases.
SKETCH_SIZE = 2048
#: Quantiles that stand for a sketch when two are compared: a share is off by half of 1 / QUANTILES at most.
QUANTILES = 500

# ``n`` rows of a delivery with a text value, or with the numbers in a sketch; without both, rows whose field is missing.
PROFILE_SCHEMA = "source_file string, landed_at timestamp_ntz, column_name string, value string, n bigint, sketch binary"


def delivery_profiles(raw: DataFrame) -> DataFrame:
    """The profile of every delivered file in ``raw``."""
    fields = [F.struct(F.lit(c).alias("column_name"), null_if_missing(c).alias("value")) for c in TEXT_COLUMNS]
    texts = raw.select("source_file", "landed_at", F.inline(F.array(*fields)))
    texts = texts.groupBy("source_file", "column_name", "value").agg(F.min("landed_at").alias("landed_at"), F.count("*").alias("n"))

    numbers = raw.select("source_file", "landed_at", *[parse_number(c).alias(c) for c in NUMBER_COLUMNS])
    measures = [F.struct(F.count(c).alias("n"), F.kll_sketch_agg_double(c, SKETCH_SIZE).alias("sketch")).alias(c) for c in NUMBER_COLUMNS]
    by_file = numbers.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"), F.count("*").alias("rows"), *measures)

    def part(column: str, n: Column, sketch: Column) -> Column:
        return F.struct(F.lit(column).alias("column_name"), n.alias("n"), sketch.alias("sketch"))

    there = [part(c, F.col(f"{c}.n"), F.col(f"{c}.sketch")) for c in NUMBER_COLUMNS]
    missing = [part(c, F.col("rows") - F.col(f"{c}.n"), F.lit(None).cast("binary")) for c in NUMBER_COLUMNS]
    sketched = by_file.select("source_file", "landed_at", F.inline(F.array(*there, *missing))).where("n > 0")
    return texts.unionByName(sketched, allowMissingColumns=True).select(*schema_of(PROFILE_SCHEMA).names)


def add_profiles(raw: DataFrame, table: str) -> DataFrame:
    """Add the profiles of the files in ``raw`` that the table at this path lacks, and
    return all of it. The table is made if need be. One write adds them all, so a
    stopped run adds none."""
    spark = raw.sparkSession
    literal_table(spark, [], PROFILE_SCHEMA).coalesce(1).write.mode("append").parquet(table)
    stored = spark.read.schema(PROFILE_SCHEMA).parquet(table)
    new = raw.join(stored.select("source_file").distinct(), "source_file", "left_anti")
    delivery_profiles(new).write.mode("append").parquet(table)
    return spark.read.schema(PROFILE_SCHEMA).parquet(table)


def _number_distances(files: DataFrame) -> DataFrame:
    """The largest difference between the shares of values not above x in ``sketch``
    and in ``earlier_sketch``, of each file and column with values in both."""
    ranks = F.array(*[F.lit((i + 0.5) / QUANTILES) for i in range(QUANTILES)])

    def steps(sketch: str, step: int) -> Column:
        return F.transform(F.kll_sketch_get_quantile_double(sketch, ranks), lambda x: F.struct(x.alias("x"), F.lit(step).alias("step")))

    both = files.where("sketch is not null and earlier_present > 0")
    points = both.select("source_file", "column_name", F.inline(F.concat(steps("sketch", 1), steps("earlier_sketch", -1))))
    points = points.groupBy("source_file", "column_name", "x").agg(F.sum("step").alias("step"))
    lead = points.withColumn("lead", F.sum("step").over(Window.partitionBy("source_file", "column_name").orderBy("x")))
    return lead.groupBy("source_file", "column_name").agg((F.max(F.abs("lead")) / QUANTILES).alias("distance"))


def drift_between_deliveries(profiles: DataFrame) -> DataFrame:
    """For each delivered file and column, how far its values differ from those of
    all files before it, by ``landed_at``, then ``source_file``.

    ``distance`` is 0 for equal shares and 1 for no value in common: half the summed differences
    of the values' shares for texts, the largest difference between the cumulative
    shares for numbers, which may be off by 0.01. It is null where either side has no value."""
    present = F.col("value").isNotNull() | F.col("sketch").isNotNull()
    files = profiles.groupBy("source_file", "column_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).alias("present"),
        F.any_value("sketch", True).alias("sketch"),
    )
    # One row per file and column.
    before = Window.partitionBy("column_name").orderBy("landed_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select(
        "*",
        F.sum("rows").over(before).alias("earlier_rows"),
        F.sum("present").over(before).alias("earlier_present"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(before).alias("earlier_sketch"),
    )

    values = profiles.where("value is not null").select("source_file", "column_name", "value", "n")
    values = values.join(files.drop("sketch", "earlier_sketch"), ["source_file", "column_name"])
    value_before = Window.partitionBy("column_name", "value").orderBy("landed_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("n").over(value_before), F.lit(0)) / F.nullif("earlier_present", F.lit(0))
    shares = values.select("source_file", "column_name", "earlier_present", (F.col("n") / F.col("present")).alias("share"), earlier.alias("earlier"))
    # Values that the file lacks differ by their whole earlier share.
    apart = F.sum(F.abs(F.col("share") - F.col("earlier"))) + 1 - F.sum("earlier")
    texts = shares.where("earlier_present > 0").groupBy("source_file", "column_name").agg((apart / 2).alias("distance"))

    return files.join(texts.unionByName(_number_distances(files)), ["source_file", "column_name"], "left").select(
        "source_file",
        "column_name",
        "landed_at",
        "rows",
        (1 - F.col("present") / F.col("rows")).alias("missing_share"),
        (1 - F.col("earlier_present") / F.col("earlier_rows")).alias("earlier_missing_share"),
        "distance",
    )


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of every delivered file against those before it."""
    profiles = add_profiles(read_spend_raw(spark, folder), f"{new_work_dir(spark, 'drift')}/profiles")
    return drift_between_deliveries(profiles)
