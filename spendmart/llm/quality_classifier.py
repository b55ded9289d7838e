"""Text quality by a naive Bayes support vector machine.

A text's features are the words and word pairs that occur in it, hashed into a
fixed number of places. Each feature weighs as much as the log ratio of its
share among good and among bad texts, and a linear model with hinge loss is fitted to
these weights by dual coordinate descent. The score is the model's margin put
between 0 and 1.

The model is fitted in one task to at most ``MAX_LABELLED`` labelled texts, a fixed
draw by their ids. Scoring streams over whole texts, one at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.llm.storage import drawn_rows, read_documents
from spendmart.llm.texts import per_text, word_hashes, words_of

PLACES = 1 << 18
MAX_LABELLED = 12_000
SMOOTHING = 1.0
PENALTY = 0.01
EPOCHS = 10
#: Stands for a word that repeats the one before it.
AGAIN = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xC2B2AE3D27D4EB4F)


def features(text: str | None) -> np.ndarray:
    """Places of the words and word pairs that occur in the text. A word that
    repeats the one before counts as a repetition, whatever the word is."""
    hashes = word_hashes(words_of(text))
    hashes[1:][hashes[1:] == hashes[:-1]] = AGAIN
    pairs = (hashes[:-1] * AGAIN) ^ hashes[1:]
    return np.unique((np.concatenate([hashes, pairs]) * SPREAD) >> np.uint64(64 - 18)).astype(np.int32)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """From 0 to 1, higher for better texts; a text without words has the
        score that the bias alone gives."""
        margin = float(self.weights[features(text)].sum()) + self.bias
        return float(1.0 / (1.0 + np.exp(-np.clip(margin, -50.0, 50.0))))


def fit_model(examples: list[np.ndarray], good: np.ndarray, seed: int = 0) -> QualityModel:
    """Fit to the features of labelled texts. Each class has the same weight as
    a whole. With one class only, every score leans to that class."""
    counts = np.full((2, PLACES), SMOOTHING)
    for found, label in zip(examples, good.astype(int)):
        counts[label, found] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    ratio = np.log(shares[1] / shares[0])

    sign = np.where(good, 1.0, -1.0)
    sizes = np.bincount(good.astype(int), minlength=2)
    most = PENALTY * sizes.max() / np.maximum(sizes, 1)[good.astype(int)]
    norms = np.array([np.square(ratio[found]).sum() + 1.0 for found in examples])
    weights, bias, dual = np.zeros(PLACES), 0.0, np.zeros(len(examples))
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            found = examples[i]
            slack = sign[i] * (weights[found] @ ratio[found] + bias) - 1.0
            step = min(max(dual[i] - slack / norms[i], 0.0), most[i]) - dual[i]
            if step:
                dual[i] += step
                weights[found] += step * sign[i] * ratio[found]
                bias += step * sign[i]
    return QualityModel(weights * ratio, bias)


def train_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit to ``docs`` (doc_id, text) by ``labels`` (doc_id, quality). Labels
    without a document or a value are passed over. A repeated id counts once, with its
    lowest label and its first text in order. Without any labels, all texts score a half."""
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # At most max_labelled rows, so they can be broadcast.
    found = docs.join(F.broadcast(drawn_rows(known, max_labelled, "doc_id")), "doc_id")
    chosen = found.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    examples = chosen.select("doc_id", per_text(features, "array<int>")("text").alias("found"), "quality")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "quality"], kind="stable")
        model = fit_model(list(rows["found"]), rows["quality"].to_numpy(dtype=int) == 1)
        return pd.DataFrame({"weights": [model.weights], "bias": [model.bias]})

    fitted = examples.groupBy().applyInPandas(fit, "weights array<double>, bias double").first()
    return QualityModel(np.array(fitted["weights"]), fitted["bias"]) if fitted else QualityModel(np.zeros(PLACES), 0.0)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents by the checksum of their id, kept for testing;
    false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out())


def drop_poor_documents(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The documents whose score is at least a half, with all their columns."""
    return docs.where(per_text(model.score, "double")(text) >= 0.5)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that has not seen the labels
    of the held-out third."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    model = train_quality_model(docs, read_training_labels(spark, folder))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), per_text(model.score, "double")("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
