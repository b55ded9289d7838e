"""The corpus pipeline over a small folder made up for the test."""

import random

import corpus_pipeline


def test_pipeline_keeps_every_distinct_good_document(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=200)), "en", "web", 0) for i in range(60)]
    rows += [(100 + i, " ".join(rng.choices(["!!!", "$$$", "***"], k=200)), "en", "web", 0) for i in range(30)]
    # An invented address, an exact copy and a near copy.
    rows += [(200, rows[0][1], "en", "web", 0), (201, rows[1][1] + "\n", "en", "web", 0), (202, "mail me@example.org " + rows[2][1][::-1], None, None, None)]
    labels = [(i, int(i < 60), 0) for i in [*range(60), *range(100, 130)]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    held = {d for r in packed for d in r["doc_ids"]}
    assert held - {202} == (set(range(60)) - {0}) | {200}
    assert not any("me@example.org" in t for r in packed for t in r["texts"])
