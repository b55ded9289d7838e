"""Merging stored dimension members that name one value in several spellings.

The insert-only load compares text exactly, so each spelling became a member of
its own and splits the spend of its value. The merge writes the star anew: of
each set of equal members the most referenced one stays, and the fact rows of the
others move to it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendmart.model import DIMENSIONS, FACT_TABLE, GOLD_SCHEMAS, Dimension
from spendmart.plans.quality import canonical_state
from spendmart.session import new_work_dir
from spendmart.sources.raw import read_table, table_path
from spendmart.sources.warehouse import Star, read_star

MERGED_SCHEMA = "dimension string, member_id bigint, kept_id bigint, moved_rows bigint"


def replaced_members(star: Star, dim: Dimension) -> DataFrame:
    """Members of the dimension that give way to another one with the same natural
    key: the most referenced one stays, of several the one with the smallest id.
    Case, white space and the composition of accents don't matter in text, and
    null equals only null."""
    members = star.dimension(dim.table)
    text = {f.name for f in members.schema.fields if isinstance(f.dataType, T.StringType)}
    # Structs compare their nulls as equal.
    key = F.struct(*[(canonical_state(F.col(c)) if c in text else F.col(c)).alias(c) for c in dim.natural_key])
    used = star.fact.groupBy(F.col(dim.fact_column).alias("member_id")).agg(F.count("*").alias("moved_rows"))
    counted = members.select(F.col(dim.id_column).alias("member_id"), key.alias("key")).join(used, "member_id", "left").fillna(0, "moved_rows")
    best = counted.groupBy("key").agg(F.min(F.struct(-F.col("moved_rows"), "member_id")).alias("best"), F.count("*").alias("members"))
    several = best.where("members > 1").select("key", F.col("best.member_id").alias("kept_id"))
    return counted.join(several, "key").where("member_id <> kept_id").select(F.lit(dim.table).alias("dimension"), "member_id", "kept_id", "moved_rows")


def merge_members(spark: SparkSession, star: Star, target: str) -> DataFrame:
    """Write the merged star and the list of replaced members (``merged_members``)
    to the new folder ``target``, and return that list."""
    found = reduce(DataFrame.unionByName, [replaced_members(star, dim) for dim in DIMENSIONS])
    found.select(*[F.col(c).cast(t) for c, t in (part.split() for part in MERGED_SCHEMA.split(", "))]).write.parquet(table_path(target, "merged_members"))
    merged = read_table(spark, target, "merged_members", MERGED_SCHEMA)
    fact = star.fact
    for dim in DIMENSIONS:
        gone = merged.where(F.col("dimension") == dim.table)
        members = star.dimension(dim.table)
        members.join(gone.select(F.col("member_id").alias(dim.id_column)), dim.id_column, "left_anti").write.parquet(table_path(target, dim.table))
        moves = gone.select(F.col("member_id").alias(dim.fact_column), "kept_id")
        kept = F.coalesce("kept_id", dim.fact_column).cast(star.fact.schema[dim.fact_column].dataType)
        fact = fact.join(moves, dim.fact_column, "left").withColumn(dim.fact_column, kept).drop("kept_id")
    fact.select(*GOLD_SCHEMAS[FACT_TABLE].names).write.parquet(table_path(target, FACT_TABLE))
    return merged


def dimension_merge_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stored star's members that differ only in spelling; one row per
    member that gave way, with the fact rows that moved."""
    return merge_members(spark, read_star(spark, folder), new_work_dir(spark, "merged-star"))
