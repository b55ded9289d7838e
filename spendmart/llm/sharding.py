"""Reproducible shuffling of a corpus into shards of equal row counts.

Rows get numbers 0 to n - 1, and a keyed permutation of these numbers says where
each row goes: position p lies in shard ``p % shards`` at slot ``p // shards``.
The permutation is a Feistel network over the next power of four, walked along
its cycle until the result is below n. It needs no sort and no table: shard and
slot follow from a row's number, n and the seed alone, and so does the way back."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmart.llm.storage import read_documents, stored

ROUNDS = 6
#: Rows are numbered within so many hash buckets, each in one task.
BUCKETS = 4096


def _mixed(half: np.ndarray, key: int) -> np.ndarray:
    """Round function: a 64-bit finaliser over the half and the round's key."""
    x = half + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _keys(seed: int) -> list[int]:
    return [int(k) for k in np.random.default_rng(seed).integers(0, 1 << 63, ROUNDS)]


def permuted(numbers: np.ndarray, total: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Where the keyed permutation of 0 to ``total`` - 1 puts each number, or
    with ``inverse`` which number it puts at each place."""
    width = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    low, shift, keys = np.uint64((1 << width) - 1), np.uint64(width), _keys(seed)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & low
        for key in reversed(keys) if inverse else keys:
            if inverse:
                left, right = right ^ (_mixed(left, key) & low), left
            else:
                left, right = right, left ^ (_mixed(right, key) & low)
        return left << shift | right

    out = once(np.asarray(numbers, dtype=np.uint64))
    while (outside := out >= total).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def numbered(rows: DataFrame, by: list[str]) -> DataFrame:
    """Each row as a struct ``row`` with its ``number``, from 0 without gaps, and
    the ``total``. The numbers depend on the values in ``by`` alone, not on how
    the rows are partitioned; rows that agree in all of them are interchangeable."""
    bucket = F.pmod(F.xxhash64(*by), F.lit(BUCKETS)).alias("bucket")
    sizes = rows.groupBy(bucket).agg(F.count("*").alias("size"))
    # At most BUCKETS rows: a window over all of them, and a broadcast.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"), F.sum("size").over(Window.partitionBy()).alias("total")
    )
    within = Window.partitionBy("bucket").orderBy(*[f"row.{c}" for c in by])
    placed = rows.select(bucket, F.struct("*").alias("row")).withColumn("place", F.row_number().over(within) - 1)
    return placed.join(F.broadcast(starts), "bucket").select("row", (F.col("start") + F.col("place")).alias("number"), "total")


def assign_shards(rows: DataFrame, shards: int, by: list[str], seed: int = 0) -> DataFrame:
    """``rows`` with their ``shard`` and ``slot``. Shards hold the same number of
    rows or one more, and slots count from 0 without gaps. Columns of ``rows``
    with these names are replaced; nulls in ``by`` are values like any other."""

    @F.pandas_udf("long")
    def place(numbers: pd.Series, totals: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), int(totals.max()), seed) if len(numbers) else [], dtype="int64")

    placed = numbered(rows, by).select("row", place("number", "total").alias("position"))
    return placed.select(
        *[f"row.{c}" for c in rows.columns if c not in ("shard", "slot")],
        F.expr(f"int(position % {shards})").alias("shard"),
        F.expr(f"position div {shards}").alias("slot"),
    )


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write rows with ``shard`` and ``slot`` as one folder for each shard, in
    files that follow each other in the order of the slots."""
    shards = placed.agg(F.max("shard")).first()[0]
    ranges = placed.repartitionByRange(files_per_shard * (1 if shards is None else shards + 1), "shard", "slot")
    ranges.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a shuffle into 16 shards with equal
    row counts, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    slim = read_documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = assign_shards(stored(slim, "shard-rows"), shards=16, by=["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
