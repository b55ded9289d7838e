"""Tables the corpus jobs read and the intermediate tables they write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.session import new_work_dir


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    What is built on the result neither repeats the work behind it nor depends
    on the executors that did it."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drawn_rows(df: DataFrame, most: int, *key: str) -> DataFrame:
    """At most ``most`` rows of ``df``, a fixed draw by a hash of the ``key``.

    Rows beyond twice as many are left out by their hash alone, so what is sent to
    be ordered doesn't grow with the number of rows or partitions."""
    total, order = df.count(), F.xxhash64(*key)
    if total > 2 * most:
        df = df.where(order < -(1 << 63) + (1 << 64) * 2 * most // total)
    return df.orderBy(order, *key).limit(most)
