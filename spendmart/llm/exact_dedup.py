"""Exact deduplication of texts when single texts may fill much of the corpus.

Texts are compared by their SHA-256 digest. A Misra-Gries summary finds the
digests that may hold more than a given share of the rows. Their winners are
counted exactly and broadcast, so that all their other copies are settled where
they are read. Only the remaining digests are shuffled, and none of those is
large. Everything here runs inside the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmart.llm.storage import read_documents, stored

#: The summary keeps 1 / SHARE digests, which bounds what is broadcast.
SHARE = 0.001
RESULTS = ("text_sha256", "keep_id", "group_size", "kept")


def _digested(docs: DataFrame, text: str, doc_id: str, columns: list[str]) -> DataFrame:
    """Every row's ``id``, the digest of its text, and ``columns`` as ``row``."""
    digest = F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_sha256")
    return docs.select(F.col(doc_id).alias("id"), digest, F.struct(*columns).alias("row"))


def frequent_winners(digests: DataFrame, share: float = SHARE) -> DataFrame:
    """Exact size and largest id of every group of equal digests that holds more
    than ``share`` of the rows, and of some smaller ones: at most 1 / ``share``
    rows."""
    summary = digests.select("text_sha256").freqItems(["text_sha256"], share)
    candidates = summary.select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    found = digests.join(F.broadcast(candidates), "text_sha256")
    return found.groupBy("text_sha256").agg(F.max("id").alias("frequent_id"), F.count("*").alias("frequent_size"))


def resolve_copies(rows: DataFrame, winners: DataFrame) -> DataFrame:
    """The outcome for each of the rows (id, text_sha256, row): the columns of
    ``row``, ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``."""
    known = rows.join(F.broadcast(winners), "text_sha256", "left")
    copies = F.col("frequent_size").isNotNull() & ~F.col("id").eqNullSafe(F.col("frequent_id"))
    settled = known.where(copies).select(
        "row.*", "text_sha256", F.col("frequent_id").alias("keep_id"), F.col("frequent_size").alias("group_size"), F.lit(False).alias("kept")
    )
    ranked = Window.partitionBy("text_sha256").orderBy(F.desc_nulls_last("id"))
    group = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranks = known.where(~copies).select(
        "row",
        "text_sha256",
        F.first("id").over(group).alias("keep_id"),
        F.coalesce("frequent_size", F.count("*").over(group)).alias("group_size"),
        (F.row_number().over(ranked) == 1).alias("kept"),
    )
    return settled.union(ranks.select("row.*", "text_sha256", "keep_id", "group_size", "kept"))


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", share: float = SHARE) -> DataFrame:
    """Every row of ``docs`` without its text, with its digest, the id of the
    copy that stays (the largest; null only if all are), the number of copies
    and whether this row is the one that stays. A null text counts as empty. Of
    rows that repeat that id and the text, one stays. Columns of ``docs`` with
    the names of the results are replaced."""
    columns = [c for c in docs.columns if c != text and (c == doc_id or c not in RESULTS)]
    rows = stored(_digested(docs, text, doc_id, columns), "text-digests")
    return resolve_copies(rows, stored(frequent_winners(rows, share), "frequent-texts"))


def drop_exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", share: float = SHARE) -> DataFrame:
    """One row of each group of equal texts, with all its columns: the one with
    the largest id."""
    digests = stored(_digested(docs, text, doc_id, [doc_id]).drop("row"), "text-digests")
    winners = stored(frequent_winners(digests, share), "frequent-texts")
    rows = _digested(docs, text, doc_id, docs.columns).withColumn("row", F.struct("row"))
    return resolve_copies(rows, winners).where("kept").select("row.*")


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays: the one with the
    largest id."""
    marked = exact_duplicates(read_documents(spark, folder).select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
