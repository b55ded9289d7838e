"""Phrases whose words stand together far more often than apart.

A phrase counts if it occurs at least ``min_count`` times. Most runs of words in a
corpus occur once, so they are not counted outright. First, every run becomes a
number in one of many hash partitions, and each partition keeps a Misra-Gries
summary: at most as many counters as its mass (the occurrences in it) divided by
``min_count``, plus one. Such a summary undercounts by less than ``min_count``, so
no frequent phrase is lost, and summaries of parts merge into one of the whole.
What it keeps goes into a bitmap of fixed size, and a second pass counts exactly,
by their text, the phrases that the bitmap lets through.

A phrase's score compares it with the two parts into which it can be cut."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmart.llm.storage import read_documents, stored
from spendmart.llm.texts import word_hashes

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
#: Bytes of text, and runs of words, that are counted together.
BLOCK = 1 << 21
#: Occurrences that a hash partition is to hold, which bounds its memory.
PART_MASS = 1 << 24
#: The bitmap has 2 ** MAP_POWER bits; if it fills up, the second pass counts more, and the result stays the same.
MAP_POWER = 26
SLICE_POWER = 20

#: A-Z become lower-case and all ends of a piece a line end.
FOLDED = bytes.maketrans(string.ascii_uppercase.encode() + b".,;:!?\x0b\x0c\r", string.ascii_lowercase.encode() + b"\n" * 9)
#: Stands between pieces as a word of its own; no UTF-8 text has this byte.
BREAK = b"\xff"
BREAK_HASH = np.uint64(xxhash.xxh3_64_intdigest(BREAK))
ODD = np.uint64(0x9E3779B97F4A7C15)

SUMMARIES = "part int, mass long, items binary, counts binary"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * ODD
    return values ^ (values >> np.uint64(29))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The folded texts of each language, joined to about BLOCK bytes."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            for row in batch.slice(start, 256).to_pylist():
                folded = (row["text"] or "").encode().translate(FOLDED)
                held[row["lang"]].append(folded)
                size += len(folded)
                if size >= BLOCK:
                    yield from ((lang, b"\n".join(texts)) for lang, texts in held.items())
                    held, size = defaultdict(list), 0
    yield from ((lang, b"\n".join(texts)) for lang, texts in held.items())


def word_blocks(folded: bytes, max_words: int, block: int = BLOCK) -> Iterator[tuple[list[bytes], int]]:
    """The words of a text, BREAK between its pieces, in blocks; and how many words
    at the start of each were in the block before, so that no phrase is cut."""
    carried, start, space = [], 0, re.compile(rb"\s")
    while start < len(folded):
        cut = space.search(folded, start + block)
        end = cut.start() if cut else len(folded)
        words = carried + folded[start:end].replace(b"\n", b" " + BREAK + b" ").split()
        yield words, len(carried)
        carried, start = words[len(words) - max_words + 1 :] if len(words) >= max_words else words, end


def phrase_hashes(words: list[bytes], carried: int, lang: str, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For 1 to ``max_words`` words: their number, where the runs of as many words
    begin that lie in one piece and don't end in the carried words, and their hashes."""
    hashes = word_hashes(words)
    inside = hashes != BREAK_HASH
    runs, whole = _mixed(hashes ^ np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))), inside
    for n in range(1, max_words + 1):
        if n > 1:
            runs, whole = _mixed(runs[:-1] * ODD + hashes[n - 1 :]), whole[:-1] & inside[n - 1 :]
        new = max(carried - n + 1, 0)
        starts = np.flatnonzero(whole[new:]) + new
        yield n, starts, runs[starts]


def _keys(hashes: np.ndarray, parts: int) -> np.ndarray:
    """A phrase's hash partition, above the 32 bits that stand for it there."""
    low = np.uint64(0xFFFFFFFF)
    return ((hashes >> np.uint64(32)) % np.uint64(parts)) << np.uint64(32) | hashes & low


def _added(items: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(items)
    items, counts = items[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]]))
    return items[first], np.add.reduceat(counts, first)


class Summary:
    """Misra-Gries summary of one hash partition. ``error`` is how much a count may
    be too low; it stays below the mass divided by ``capacity``."""

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.items, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self._new, self._size = [], 0

    def merge(self, items: np.ndarray, counts: np.ndarray) -> None:
        self._new.append((items, counts))
        self._size += len(items)
        if self._size > max(self.capacity, 1 << 18):
            self.settle()

    def settle(self) -> None:
        """Add what was merged; beyond its capacity, take the first count that
        doesn't fit from all."""
        if self._new:
            parts = [(self.items, self.counts), *self._new]
            self.items, self.counts = _added(*(np.concatenate(p) for p in zip(*parts)))
            self._new, self._size = [], 0
        if len(self.items) > self.capacity:
            least = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            stay = self.counts > least
            self.items, self.counts = self.items[stay], self.counts[stay] - least
            self.error += int(least)

    def frequent(self, min_count: int) -> np.ndarray:
        self.settle()
        return self.items[self.counts + self.error >= min_count]


def _summaries(batches: Iterator[pa.RecordBatch], parts: int, max_words: int) -> Iterator[pa.RecordBatch]:
    """For each hash partition, the counts of a block's phrases, and in a row of its own their mass."""

    def summed(keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found, counts = np.unique(np.concatenate(keys), return_counts=True)
        # A count takes one byte; a phrase with more than 255 is listed again.
        times = -(-counts // 255)
        small = np.full(times.sum(), 255, np.uint8)
        small[np.cumsum(times) - 1] = counts - 255 * (times - 1)
        found = np.repeat(found, times)
        of_part = (found >> np.uint64(32)).astype(np.int32)
        first = np.flatnonzero(np.diff(of_part, prepend=-1))
        ends = np.append(first, len(found))

        def packed(values: np.ndarray) -> pa.Array:
            places = pa.py_buffer((ends * values.itemsize).astype(np.int32))
            return pa.Array.from_buffers(pa.binary(), len(first), [None, places, pa.py_buffer(values)])

        part, masses = pa.array(of_part[first]), pa.array(np.add.reduceat(small, first, dtype=np.int64))
        none, unknown = pa.nulls(len(first), pa.binary()), pa.nulls(len(first), pa.int64())
        yield pa.RecordBatch.from_arrays([part, masses, none, none], names)
        yield pa.RecordBatch.from_arrays([part, unknown, packed(found.astype(np.uint32)), packed(small)], names)

    names = ["part", "mass", "items", "counts"]
    held, size = [], 0
    for lang, folded in _gathered(batches):
        for words, carried in word_blocks(folded, max_words):
            for _, _, hashes in phrase_hashes(words, carried, lang, max_words):
                held.append(_keys(hashes, parts))
                size += len(hashes)
            if size >= BLOCK:
                yield from summed(held)
                held, size = [], 0
    if size:
        yield from summed(held)


def _places(keys: np.ndarray) -> np.ndarray:
    return _mixed(keys) >> np.uint64(64 - MAP_POWER)


def _survivors(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Places in the bitmap of the phrases that may be frequent. Rows come ordered by
    partition, its masses first."""

    def places(part: int, summary: Summary) -> pa.RecordBatch:
        keys = np.uint64(part) << np.uint64(32) | summary.frequent(min_count).astype(np.uint64)
        return pa.RecordBatch.from_arrays([pa.array(_places(keys).astype(np.int64))], ["place"])

    part, mass, summary = None, 0, None
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in ("part", "mass", "items", "counts")}
            if row["part"] != part:
                if summary:
                    yield places(part, summary)
                part, mass, summary = row["part"], 0, None
            if row["items"] is None:
                mass += row["mass"]
                continue
            summary = summary or Summary(mass // min_count + 1)
            summary.merge(np.frombuffer(row["items"], np.uint32), np.frombuffer(row["counts"], np.uint8).astype(np.int64))
    if summary:
        yield places(part, summary)


def frequent_phrase_map(docs: DataFrame, parts: int, min_count: int, max_words: int) -> np.ndarray:
    """Bitmap, in bytes, that has every phrase of ``docs`` (lang, text) with at least
    ``min_count`` occurrences, and a few others."""
    summaries = docs.mapInArrow(partial(_summaries, parts=parts, max_words=max_words), SUMMARIES)
    ordered = summaries.repartition("part").sortWithinPartitions("part", F.col("items").isNotNull())
    places = ordered.mapInArrow(partial(_survivors, min_count=min_count), "place long").distinct()

    def bits(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        flags = np.zeros(1 << SLICE_POWER, dtype=np.uint8)
        flags[rows["place"].to_numpy() & ((1 << SLICE_POWER) - 1)] = 1
        return pd.DataFrame({"slice": [key[0]], "bits": [np.packbits(flags, bitorder="little").tobytes()]})

    sliced = places.withColumn("slice", F.shiftright("place", SLICE_POWER)).groupBy("slice").applyInPandas(bits, "slice long, bits binary")
    found = np.zeros((1 << MAP_POWER - SLICE_POWER, 1 << SLICE_POWER - 3), dtype=np.uint8)
    # At most 2 ** (MAP_POWER - 3) bytes.
    for row in sliced.collect():
        found[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def _counted(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, parts: int, max_words: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of the phrases in the bitmap, by block; the empty phrase counts all words."""
    for lang, folded in _gathered(batches):
        for words, carried in word_blocks(folded, max_words):
            phrases, counts = [""], [np.zeros(1, np.int64)]
            for n, starts, hashes in phrase_hashes(words, carried, lang, max_words):
                if n == 1:
                    counts[0][0] = len(starts)
                places = _places(_keys(hashes, parts))
                may = (bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                _, first, times = np.unique(hashes[may], return_index=True, return_counts=True)
                phrases += [b" ".join(words[i : i + n]).decode() for i in starts[may][first].tolist()]
                counts.append(times)
            columns = [pa.array([lang] * len(phrases)), pa.array(phrases), pa.array(np.concatenate(counts))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """Exact occurrences ``n`` of every phrase of one to ``max_words`` words in ``docs``
    (lang, text) that has at least ``min_count`` in its language. The empty phrase counts
    all words of the language."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word takes two bytes at least, with the space behind it.
    parts = max(1, -(-size * max_words // 2 // PART_MASS))
    bitmap = frequent_phrase_map(docs, parts, min_count, max_words)
    counted = docs.mapInArrow(partial(_counted, bitmap=bitmap, parts=parts, max_words=max_words), "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def _parts_of(phrase: str, most: int) -> Column:
    """The shorter phrases of two words or more within a phrase."""
    words = F.split(phrase, " ")

    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - n + 1)
        return F.when(F.size(words) > n, F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " ")))

    return F.array_distinct(F.flatten(F.array_compact(F.array(*map(runs, range(2, most))))))


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP, part_share: int = 80
) -> DataFrame:
    """The ``top`` phrases of two to ``max_words`` words of each language by score, with
    their ``rank``, count ``a``, the counts ``l`` and ``r`` of the two parts of the
    cut that scores lowest, the language's words ``n`` and the ``score``
    2000000 a / (l + r), rounded down.

    A phrase lies within one piece, between punctuation marks or line ends. Those
    that lie within a longer one with at least ``part_share`` percent of their
    count are left out. A-Z are lower-cased. Null texts are empty, a null language is
    ``und``. Equal scores are ordered by count, then phrase; repeated rows count
    each time. Other columns are not read."""
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = stored(phrase_counts(rows, min_count, max_words), "phrase-counts")
    phrases = counts.where(F.contains("phrase", F.lit(" ")))
    longer = phrases.select("lang", F.explode(_parts_of("phrase", max_words)).alias("phrase"), F.col("n").alias("longer"))
    longest = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    held = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("n").cast("decimal(20,0)") * part_share
    whole = phrases.join(longest, ["lang", "phrase"], "left").where(~F.coalesce(held, F.lit(False))).select("lang", "phrase", F.col("n").alias("a"))

    words = F.split("phrase", " ")
    cut = whole.select("lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    first, rest = F.array_join(F.slice("words", F.lit(1), F.col("k")), " "), F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")
    cut = cut.select("lang", "phrase", "a", "k", first.alias("first"), rest.alias("rest"))
    cut = cut.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cut = cut.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    lowest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("n"))
    # One row per language.
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of every language in the documents."""
    return collocations(read_documents(spark, folder))
