"""Bounded draws for fitting, and what held-out labels must not do."""

import random

from pyspark.sql import functions as F

from spendmart.llm import quality_classifier
from spendmart.llm.storage import drawn_rows


def test_draw_is_fixed_and_bounded(spark):
    rows = spark.range(20_000).select((F.col("id") % 15_000).alias("key"))
    drawn = [r["key"] for r in drawn_rows(rows, 500, "key").collect()]
    assert len(drawn) == 500 and sorted(drawn) == sorted(r["key"] for r in drawn_rows(rows.repartition(7), 500, "key").collect())
    assert drawn_rows(rows, 30_000, "key").count() == 20_000
    assert drawn_rows(rows.limit(0), 5, "key").count() == 0


def test_held_out_labels_change_no_score(spark, tmp_path):
    rng = random.Random(23)
    texts = [" ".join(rng.choices(["red", "green", "blue"] if i % 2 else ["###", "$$$", "red"], k=20)) for i in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (3, "repeated id"), (61, None)], "doc_id long, text string")
    held_out = [r["doc_id"] for r in docs.where(quality_classifier.is_held_out()).collect()]

    def scores(name, flipped):
        labels = [(i, 1 - i % 2 if i in flipped else i % 2) for i in range(60)] + [(5, 1), (7, None)]
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / name / "labels.parquet"))
        found = quality_classifier.document_quality_scores(spark, str(tmp_path / name)).collect()
        return sorted((r["doc_id"], r["score"]) for r in found)

    assert held_out and scores("as-is", []) == scores("flipped", held_out) != scores("others", set(range(60)) - set(held_out))
