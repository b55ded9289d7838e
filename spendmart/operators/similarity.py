"""Texts within a few edits of each other, without comparing every two of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shorter(texts: Column) -> Column:
    """The texts with any one character left out."""

    def without_one(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text)))
        rest = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
        return F.coalesce(rest, F.array().cast("array<string>"))

    return F.array_distinct(F.flatten(F.transform(texts, without_one)))


def deletion_keys(text: Column, max_edits: int) -> Column:
    """Hashes of all that is left of a text when up to ``max_edits`` characters go.

    Two texts within as many insertions, deletions and replacements share one: what
    is left without the characters that differ."""
    left = keys = F.array(text)
    for _ in range(max_edits):
        left = _shorter(left)
        keys = F.concat(keys, left)
    return F.array_distinct(F.transform(keys, lambda rest: F.xxhash64(rest)))


def pairs_within_edits(texts: DataFrame, text: str, groups=(), max_edits: int = 2) -> DataFrame:
    """Every two of the distinct texts of a group at most ``max_edits`` apart: the columns of
    ``groups``, ``a``, ``b`` (``a`` before ``b`` in code-point order) and ``edits``.

    A text of n characters has about n * n / 2 keys for two edits, so this is meant
    for names, not for prose. Nulls are passed over."""
    keyed = texts.where(F.col(text).isNotNull()).select(*groups, F.col(text).alias("a"), F.explode(deletion_keys(F.col(text), max_edits)).alias("key"))
    met = keyed.join(keyed.withColumnRenamed("a", "b"), [*groups, "key"]).where("a < b").select(*groups, "a", "b").distinct()
    return met.withColumn("edits", F.levenshtein("a", "b", max_edits)).where("edits >= 0")
