"""Dimension maintenance: natural-key anti-joins, surrogate ids and lookups.

Natural keys compare text exactly and nulls as equal (``<=>``), so a null
member matches the stored null member instead of being added on every load.
Spark plans a null-safe equality as an ordinary hash or sort-merge join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmart.model import Dimension

# Least number of hash buckets used to number new members in parallel.
ID_BUCKETS = 64


def id_buckets(df: DataFrame) -> int:
    """Buckets for numbering: at least one per shuffle partition."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(ID_BUCKETS, partitions)


def null_safe_condition(left: str, right: str, keys) -> Column:
    return _and_all([F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def _and_all(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def unseen_members(candidates: DataFrame, stored: DataFrame, keys) -> DataFrame:
    """Candidates whose natural key no stored row has (nulls equal)."""
    cond = null_safe_condition("cand", "stored", keys)
    return candidates.alias("cand").join(with_keys_of(stored.select(*keys), candidates, keys).alias("stored"), cond, "left_anti")


def with_keys_of(stored: DataFrame, rows: DataFrame, keys) -> DataFrame:
    """The stored rows that have a key of ``rows`` (nulls equal).

    Spark can broadcast ``rows`` here if they are few. The stored side of an anti
    join or of a grouping can't shrink that way, so it is reduced first: a small
    delivery then doesn't shuffle the whole table."""
    return stored.alias("stored").join(rows.select(*keys).alias("rows"), null_safe_condition("stored", "rows", keys), "left_semi")


def next_id(stored: DataFrame, id_column: str) -> int:
    """First id above every stored id (1 for an empty table)."""
    top = stored.agg(F.max(id_column)).first()[0]
    return 1 if top is None else int(top) + 1


def assign_ids(members: DataFrame, keys, id_column: str, start: int, buckets: int | None = None) -> DataFrame:
    """Give distinct members unique ids from ``start`` upwards,
    deterministically and without a global sort.

    Members are spread over ``buckets`` hash buckets of their natural key and
    numbered within their bucket in key order; member ``r`` (from 0) of bucket
    ``b`` gets ``start + r * buckets + b``. Ids are unique, never below
    ``start``, and nearly dense (a bucket holds about ``1 / buckets`` of the
    members). They do not depend on partitioning, so a recomputed task
    gives the same ids.
    """
    buckets = buckets or id_buckets(members)
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))
    within = Window.partitionBy("_bucket").orderBy(*[F.asc_nulls_last(k) for k in keys])
    rank = F.row_number().over(within) - F.lit(1)
    numbered = members.withColumn("_bucket", bucket).withColumn(
        id_column, F.lit(start) + rank * F.lit(buckets) + F.col("_bucket")
    )
    return numbered.drop("_bucket")


def new_members_with_ids(candidates: DataFrame, stored: DataFrame, dim: Dimension, *kept: str) -> DataFrame:
    """Unseen members of a dimension with fresh ids above the stored ones,
    in table column order, then the columns ``kept``."""
    fresh = unseen_members(candidates.select(*dim.attributes, *kept), stored, dim.natural_key)
    start = next_id(stored, dim.id_column)
    return assign_ids(fresh, dim.natural_key, dim.id_column, start).select(*dim.columns, *kept)


def lookup_ids(rows: DataFrame, dim_rows: DataFrame, dim: Dimension) -> DataFrame:
    """Add the dimension id of each row's natural key (left join, nulls equal).

    A natural key held by several members (several null members are legal
    under a unique constraint, and the profile has none) resolves to its
    smallest id, so a lookup never multiplies rows.

    Keys are compared as structs, which are equal if their nulls are: so the members stay
    where the grouping put them. Rows aren't shuffled for a dimension that fits into memory."""
    key = F.struct(*dim.natural_key).alias("key")
    resolved = dim_rows.groupBy(key).agg(F.min(dim.id_column).alias(dim.id_column))
    if not dim.grows_with_fact:
        resolved = F.broadcast(resolved)
    joined = rows.alias("r").join(resolved.alias("d"), F.struct(*[F.col(f"r.{k}") for k in dim.natural_key]) == F.col("d.key"), "left")
    return joined.select("r.*", F.col(f"d.{dim.id_column}").alias(dim.id_column))
