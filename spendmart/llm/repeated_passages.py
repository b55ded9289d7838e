"""Removing passages that an earlier document already has.

Every window of ``WINDOW`` words counts. To find equal windows without moving all
of them, each window names as its anchor the run of ``GRAM`` words in it that
hashes lowest. Equal windows have equal anchors, and neighbouring windows mostly
share theirs, so a document is a short list of anchors, each with the fingerprints
of its windows together. Anchors that only one document has are dropped first. What
is left is compared as a whole where all occurrences are alike, and window by window
only where they differ: at the ends of a passage and around changed words. Only for
these are the fingerprints of single windows taken from the texts once more; they
have 64 bits, as shorter ones would soon agree by chance under a common anchor."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.llm.storage import read_documents, stored
from spendmart.llm.texts import word_hashes, words_of

WINDOW = 50
GRAM = 8
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
ANCHORED = "place long, row_hash long, anchor long, first int, kind long, size int"
SINGLE = "place long, row_hash long, anchor long, first int, windows array<long>"
#: Documents without an id come after all others.
LAST = (1 << 63) - 1


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of every run of ``width`` words."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(BASE, len(hashes)), dtype=np.uint64)])
    runs = (sums[width:] - sums[:-width]) * _powers(INVERSE, len(hashes) - width + 1)
    runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return runs ^ (runs >> np.uint64(32))


def anchored_windows(text: str | None) -> tuple[np.ndarray, ...]:
    """The text's anchors in order: their hashes, each one's first window, a
    fingerprint of its windows together, and where they end in the last array,
    the fingerprints of all windows."""
    hashes = word_hashes(words_of(text))
    if len(hashes) < WINDOW:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int32, np.int64, np.int64, np.int64))
    grams, windows = _rolling(hashes, GRAM), _rolling(hashes, WINDOW)
    lowest = np.lib.stride_tricks.sliding_window_view(grams, WINDOW - GRAM + 1).argmin(axis=1) + np.arange(len(windows))
    first = np.flatnonzero(np.diff(lowest, prepend=-1))
    ends = np.append(first[1:], len(windows))
    within = np.arange(len(windows)) - np.repeat(first, ends - first)
    kinds = np.add.reduceat(windows * _powers(BASE, WINDOW)[within], first)
    return grams[lowest[first]].view(np.int64), first.astype(np.int32), kinds.view(np.int64), ends, windows.view(np.int64)


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for start in range(0, batch.num_rows, 256):
            found = [anchored_windows(t)[:4] for t in texts.slice(start, 256).to_pylist()]
            counts = [len(f[0]) for f in found]
            anchors, first, kinds, ends = (np.concatenate(parts) for parts in zip(*found))
            of_row = [np.repeat(batch.column(c).slice(start, 256).to_numpy(), counts) for c in ("place", "row_hash")]
            columns = [*of_row, anchors, first, kinds, (ends - first).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["place", "row_hash", "anchor", "first", "kind", "size"])


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of those anchors whose first windows are in ``firsts``."""
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            rows = []
            for row in batch.slice(start, 64).to_pylist():
                anchors, first, _, ends, windows = anchored_windows(row["text"])
                for i in np.flatnonzero(np.isin(first, row["firsts"])):
                    rows.append((row["place"], row["row_hash"], anchors[i], first[i], windows[first[i] : ends[i]]))
            if rows:
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()))
                columns = [pa.array(values, t) for values, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, ["place", "row_hash", "anchor", "first", "windows"])


def repeated_windows(rows: DataFrame) -> DataFrame:
    """Runs of windows (place, row_hash, first, size) that also occur at a smaller
    ``place``, for rows (place, row_hash, text)."""
    anchored = stored(rows.mapInArrow(_anchored, ANCHORED), "passages-anchored")
    # The grouped sides of the joins are stored: Spark can only split a common
    # anchor's rows over tasks if no grouping by anchor shares the join's stage.
    ends = anchored.groupBy("anchor").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    shared = stored(ends.where("low < high").select("anchor"), "passages-shared")
    live = stored(anchored.join(shared, "anchor", "left_semi"), "passages-live")
    owners = stored(live.groupBy("anchor", "kind").agg(F.min("place").alias("owner")), "passages-owners")
    alike = live.join(owners, ["anchor", "kind"]).where("owner < place").select("place", "row_hash", "first", "size")
    mixed = stored(owners.groupBy("anchor").count().where("count > 1").select("anchor"), "passages-mixed")
    firsts = live.join(mixed, "anchor", "left_semi").groupBy("place", "row_hash").agg(F.collect_set("first").alias("firsts"))
    listed = stored(rows.join(firsts, ["place", "row_hash"]).select("place", "row_hash", "text", "firsts").mapInArrow(_single, SINGLE), "passages-single")
    single = listed.select("place", "row_hash", "anchor", "first", F.posexplode("windows").alias("offset", "window"))
    lowest = stored(single.groupBy("anchor", "window").agg(F.min("place").alias("owner")), "passages-windows")
    apart = single.join(lowest, ["anchor", "window"]).where("owner < place")
    return alike.union(apart.select("place", "row_hash", (F.col("first") + F.col("offset")).alias("first"), F.lit(1).alias("size")))


def without_windows(text: str | None, first: np.ndarray, size: np.ndarray) -> tuple[int, int, str]:
    """Number of words, how many of them the runs of windows cover, and the
    others joined by spaces."""
    words = words_of(text)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, np.asarray(first) + size + WINDOW - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def remove_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every document with ``n_words``, ``n_removed`` and ``kept_text``: the words
    outside all windows of 50 that a document with a smaller id also has, joined
    by single spaces. A null text has no words; a null id comes after all others,
    and rows with the same id don't count as earlier. Other columns are left out."""
    rows = docs.select(
        F.col(doc_id).alias("id"), F.coalesce(F.col(doc_id), F.lit(LAST)).alias("place"), F.xxhash64(text).alias("row_hash"), F.col(text).alias("text")
    )
    runs = repeated_windows(rows.select("place", "row_hash", "text"))
    by_row = runs.distinct().groupBy("place", "row_hash").agg(F.collect_list(F.struct("first", "size")).alias("runs"))

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cleaned(texts: pd.Series, firsts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        none = np.zeros(0, dtype=np.int64)
        done = [without_windows(t, none if f is None else f, none if s is None else s) for t, f, s in zip(texts, firsts, sizes)]
        return pd.DataFrame(done, columns=["n_words", "n_removed", "kept_text"])

    joined = rows.join(by_row, ["place", "row_hash"], "left")
    return joined.select(F.col("id").alias(doc_id), cleaned("text", "runs.first", "runs.size").alias("done")).select(doc_id, "done.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of 50 words or more that
    an earlier document has, and a digest of the words that stay."""
    cleaned = remove_repeated_passages(read_documents(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
