"""From raw documents to training sequences, stage by stage.

Every stage takes the documents that the one before it kept, and what it decides
takes effect: poor documents, copies and near copies go, personal data is replaced,
and what is left is packed. ``run`` writes each stage's documents to the cluster's
shared folder and reads them again, so a lost executor costs one stage at most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmart.llm.exact_dedup import drop_exact_duplicates
from spendmart.llm.packing import pack_documents
from spendmart.llm.pii import redact_documents
from spendmart.llm.quality_classifier import drop_poor_documents, read_training_labels, train_quality_model
from spendmart.llm.simhash import drop_near_duplicates
from spendmart.llm.storage import read_documents, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    model = train_quality_model(docs.select("doc_id", "text"), read_training_labels(spark, folder))
    return drop_poor_documents(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: three-word shingles, linked
    at two or fewer differing bits."""
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with placeholders for the personal data in their texts."""
    return redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences that hold all texts, with the documents' ids."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact deduplication", keep_one_copy),
    ("near-duplicate removal", keep_one_near_copy),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequences from the folder's documents."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
