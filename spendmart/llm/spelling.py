"""Spelling variants: words that differ from a far more frequent one by one letter.

To find all pairs one edit apart without comparing every two words, letters are
hashed to a few symbols. A reduced word has few neighbours, so all of them can be
written down: each symbol left out, and each replaced by a higher one. With words
that have all symbols in common, every pair meets once: an inserted letter is one
that the longer word leaves out. The neighbours are joined with the reduced
vocabulary, and each match is verified on the words themselves."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.llm.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
SYMBOLS = 8
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A form is at least this many times as frequent as its variant.
RATIO = 10
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Keys made at a time, which bounds the memory a very long word takes.
KEYS = 1 << 20


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs = re.compile(f"[{LETTERS}]{{{LEAST_LETTERS},}}")
    counts = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            for text in batch.column(0).slice(start, 256).to_pylist():
                counts.update(runs.findall((text or "").translate(LOWER)))
            if len(counts) > 1 << 18:
                yield rows()
                counts.clear()
    yield rows()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often (``n``) each lower-cased word of at least 7 letters occurs, for
    those that occur twice. A null text has no words."""
    counted = docs.select(text).mapInArrow(_counted, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def reduced(words: np.ndarray) -> np.ndarray:
    """Symbols, from 1, of words of one length, a row each."""
    points = words.view(np.uint32).reshape(len(words), -1).astype(np.uint64)
    return ((points * BASE) >> np.uint64(40)) % np.uint64(SYMBOLS) + np.uint64(1)


def neighbourhoods(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For reduced words of one length: the key of each, the keys of its neighbours
    in a row, and which of those count. A run of one symbol is left out from once."""
    size = symbols.shape[1]
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, BASE)]))[:size]
    terms = symbols * powers
    before = np.cumsum(terms, axis=1)
    own = before[:, -1:]
    shorter = (before - terms) + (own - before) * INVERSE
    last_of_run = np.concatenate([symbols[:, 1:] != symbols[:, :-1], np.ones((len(symbols), 1), bool)], axis=1)
    steps = np.arange(1, SYMBOLS, dtype=np.uint64)
    replaced = own[:, :, None] + powers[:, None] * steps
    higher = symbols[:, :, None] + steps <= SYMBOLS
    rows = len(symbols)
    keys = np.concatenate([shorter, replaced.reshape(rows, -1)], axis=1)
    return own[:, 0], keys, np.concatenate([last_of_run, higher.reshape(rows, -1)], axis=1)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with its key and its neighbours' keys."""
    for batch in batches:
        words = np.array(batch.column("word").to_pylist(), dtype=object)
        counts = batch.column("n").to_numpy()
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for size in np.unique(lengths).tolist():
            alike = np.flatnonzero(lengths == size)
            step = max(1, KEYS // (size * SYMBOLS))
            for start in range(0, len(alike), step):
                rows = alike[start : start + step]
                own, keys, valid = neighbourhoods(reduced(words[rows].astype(f"<U{size}")))
                ends = np.concatenate([[0], np.cumsum(valid.sum(axis=1))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[valid].view(np.int64)))
                columns = [pa.array(words[rows], pa.string()), pa.array(counts[rows]), pa.array(own.view(np.int64)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n", "key", "keys"])


def near_words(words: DataFrame) -> DataFrame:
    """Every two of the distinct ``words`` (word, n) that one inserted, deleted or
    replaced letter turns into each other: (a, a_n, b, b_n), each pair once."""
    keyed = stored(words.mapInArrow(_keyed, "word string, n long, key long, keys array<long>"), "spelling-keys")
    there = keyed.select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    around = keyed.select(F.explode("keys").alias("key"), F.col("word").alias("a"), F.col("n").alias("a_n")).join(there, "key")
    alike = keyed.select("key", F.col("word").alias("a"), F.col("n").alias("a_n")).join(there, "key").where("a < b")
    return around.union(alike).where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Each of the distinct ``words`` (word, n) with its ``form``, the most frequent
    word one edit away if that is ten times as frequent (ties: the first in
    code-point order), else null; ``root``, where forms lead in the end, the word itself if it has
    none; ``n_near``, how many words are one edit away; and ``form_n``."""
    sides = [F.struct(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"{y}_n").alias("near_n")) for x, y in ("ab", "ba")]
    both = near_words(words).select(F.inline(F.array(*sides)))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= RATIO * F.col("n")
    named = words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    named = stored(named, "spelling-forms")
    roots = _roots(named.where("form is not null").select("word", F.col("form").alias("root")))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame) -> DataFrame:
    """Where the links (word, root) lead in the end. Each pass doubles the steps taken;
    counts grow tenfold with every step, so there are few."""
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        steps = stored(steps, "spelling-roots")
        links = steps.drop("moved")
        if not steps.where("moved").take(1):
            return links
