"""Preparing text corpora for language-model training: quality filters,
deduplication, privacy, sharding, packing and tokenisation.

Every operator takes and returns DataFrames and reads whole texts. The corpus
jobs take ``(spark, folder)``, where ``folder`` holds ``documents.parquet``
(doc_id, text, lang, source, n_chars) and ``labels.parquet`` (doc_id, quality,
toxic)."""
