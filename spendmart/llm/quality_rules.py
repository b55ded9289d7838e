"""Rule-based quality statistics of texts, judged by an isolation forest.

Each text gets the counts that quality rules usually look at. Two rules with
fixed limits reject short texts and texts that repeat themselves. What passes is
judged by a forest over the statistics' shares: documents that few random splits
set apart from the rest are anomalous. How anomalous a document may be is
calibrated on all labelled rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.llm.isolation_forest import IsolationForest
from spendmart.llm.storage import drawn_rows, read_documents, stored
from spendmart.llm.texts import per_text_fields, word_hashes, words_of

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
MIN_WORDS = 50
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Rows the forest is grown from, a fixed draw by their ids; the threshold sees
#: every labelled row.
SAMPLE_ROWS = 20_000
TREES = 200
ROWS_PER_TREE = 64
#: Share of the good labelled rows that the threshold keeps.
KEEP_GOOD = 0.998


def _repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in three-word windows found twice or more."""
    if len(hashes) < 4:
        return 0
    first, second, third = hashes[:-2], hashes[1:-1], hashes[2:]
    windows = (first * np.uint64(0x9E3779B97F4A7C15) ^ second) * np.uint64(0xC2B2AE3D27D4EB4F) ^ third
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = counts[which] > 1
    covered = np.zeros(len(hashes), dtype=bool)
    for offset in range(3):
        covered[offset : offset + len(repeated)] |= repeated
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The counts named in ``STATISTICS``; a null text has no words."""
    text = text or ""
    words = words_of(text)
    lines = Counter(line for line in text.split("\n") if line.strip(WHITE_SPACE))
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        lines.total() - len(lines),
        _repeated_words(word_hashes(words)),
    )


def _shares(counts: pd.DataFrame) -> np.ndarray:
    """What the forest sees of a text: its mean word length and its share of
    symbols. Texts that repeat themselves have a rule of their own."""
    chars = counts["word_chars"].clip(lower=1)
    return np.column_stack([counts["word_chars"] / counts["n_words"].clip(lower=1), counts["n_symbols"] / chars]).astype(float)


def judge_statistics(counts: DataFrame, labels: DataFrame, doc_id: str = "doc_id", keep_good: float = KEEP_GOOD) -> DataFrame:
    """``counts`` (an id and the ``STATISTICS``) with ``base_failed``, the
    forest's ``anomaly`` and ``kept``.

    ``labels`` has the ids of good documents. The most anomalous of them, all
    but the share ``keep_good``, set the limit; without any, the forest rejects
    nothing."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed)
    drawn = drawn_rows(counts.where("not base_failed"), SAMPLE_ROWS, doc_id, *STATISTICS)
    sample = drawn.select(*STATISTICS).toPandas()
    if sample.empty:
        return counts.withColumn("anomaly", F.lit(None).cast("double")).withColumn("kept", ~F.col("base_failed"))
    forest = IsolationForest(_shares(sample), TREES, ROWS_PER_TREE)

    @F.pandas_udf("double")
    def anomaly(n_words: pd.Series, word_chars: pd.Series, n_symbols: pd.Series) -> pd.Series:
        return pd.Series(forest.scores(_shares(pd.DataFrame({"n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols}))))

    scored = stored(counts.withColumn("anomaly", anomaly("n_words", "word_chars", "n_symbols")), "quality-anomaly")
    good = scored.where("not base_failed").join(labels.select(doc_id).distinct(), doc_id, "left_semi")
    limit = good.agg(F.percentile_approx("anomaly", keep_good, 100_000)).first()[0]
    ordinary = F.lit(True) if limit is None else F.col("anomaly") <= limit
    return scored.withColumn("kept", ~F.col("base_failed") & ordinary)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of every document and whether the rules keep it."""
    statistics = per_text_fields(text_statistics, ", ".join(f"{name} long" for name in STATISTICS))
    counts = read_documents(spark, folder).select("doc_id", statistics("text").alias("found")).select("doc_id", "found.*")
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    judged = judge_statistics(stored(counts, "quality-statistics"), good)
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept", "anomaly")
