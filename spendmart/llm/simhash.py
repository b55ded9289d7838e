"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints link when they differ in at most ``max_bits`` of 64 bits.
Candidates come from the pigeonring principle: lay ``segments`` parts of the
fingerprint in a ring; if the parts differ in k bits together, then from some
part on, every chain of l consecutive parts differs in at most k * l / segments
bits. The first parts of such a chain have a budget below one bit, so they are
equal and serve as the join key; the longer chains prune the candidates before
the whole distance is taken.

Documents are compared through their distinct fingerprints, so copies cost
nothing. Where more than ``crowd`` fingerprints share a key, they are not
compared with each other: two words within k bits have a word between them that
is within half of k of both, so grouping by such middle words finds the same
links with a number of rows that only grows with the number of fingerprints."""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.llm.components import connected_components
from spendmart.llm.storage import read_documents, stored
from spendmart.llm.texts import per_text

BITS = 64
HASH_SEED = 42
#: Shingles hashed at a time, which bounds the memory a long text takes.
BLOCK = 1 << 18
#: Row v holds the eight bits of the byte v, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number.

    A-Z are lower-cased and words are split at ASCII white space. A bit is set
    if it is set in over half of the shingles' hashes, repeats included. A text
    with fewer words is one shingle; one without words has fingerprint zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    total = len(words) - width + 1
    ones = np.zeros((8, 8), dtype=np.int64)
    for start in range(0, total, BLOCK):
        part = words[start : start + BLOCK + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
        places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 8 * 256, 256)
        ones += np.bincount(places.ravel(), minlength=8 * 256).reshape(8, 256) @ BYTE_BITS
    return int(np.packbits(2 * ones.ravel() > total, bitorder="little").view("<i8")[0])


def _ring(segments: int, max_bits: int) -> tuple[list[list[int]], int]:
    """For every start in the ring, the masks of its chains of 1, 2, ... parts;
    and how many parts a chain has before its budget reaches one bit."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    parts = [((1 << cuts[i + 1]) - 1) ^ ((1 << cuts[i]) - 1) for i in range(segments)]
    chains = [[reduce(int.__or__, (parts[(s + j) % segments] for j in range(n + 1))) for n in range(segments)] for s in range(segments)]
    return chains, sum(max_bits * n < segments for n in range(1, segments + 1))


def _signed(word: int) -> int:
    return word - (1 << BITS) if word >> (BITS - 1) else word


def _keyed(prints: DataFrame, chains: list[list[int]], equal: int) -> DataFrame:
    """A row (start, key, print) for every start in the ring."""
    keys = [F.struct(F.lit(s).alias("start"), F.col("print").bitwiseAND(F.lit(_signed(c[equal - 1]))).alias("key")) for s, c in enumerate(chains)]
    return prints.select("print", F.inline(F.array(*keys)))


def _compared(keyed: DataFrame, chains: list[list[int]], max_bits: int) -> DataFrame:
    """Links among the prints that share a key, each pair compared."""
    differ = F.col("a").bitwiseXOR(F.col("b"))
    segments = len(chains)

    def within(chain: list[int]) -> Column:
        budgets = [F.bit_count(differ.bitwiseAND(F.lit(_signed(mask)))) <= max_bits * (n + 1) // segments for n, mask in enumerate(chain)]
        return reduce(Column.__and__, budgets)

    viable = reduce(lambda rest, s: F.when(F.col("start") == s, within(chains[s])).otherwise(rest), range(segments), F.lit(False))
    left = keyed.select("start", "key", F.col("print").alias("a"))
    right = keyed.select("start", "key", F.col("print").alias("b"))
    return left.join(right, ["start", "key"]).where(F.col("a") < F.col("b")).where(viable & (F.bit_count(differ) <= max_bits)).select("a", "b")


def _through_middles(keyed: DataFrame, chains: list[list[int]], equal: int, max_bits: int) -> DataFrame:
    """The same links, or others that join the same prints, without pairs."""
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = []
    for chain in chains:
        free = [1 << i for i in range(BITS) if not chain[equal - 1] >> i & 1]
        flips.append([_signed(sum(c)) for n in range(far + 1) for c in combinations(free, n)])
    flip = F.explode(F.element_at(F.array(*[F.array(*map(F.lit, f)) for f in flips]), F.col("start") + 1))
    middles = keyed.select("start", "print", flip.alias("flip")).select(
        "start", "print", F.col("print").bitwiseXOR(F.col("flip")).alias("middle"), F.bit_count("flip").alias("off")
    )
    # A middle word has only so many words around it: the sets stay small.
    grouped = middles.groupBy("start", "middle").agg(F.min(F.struct("off", "print")).alias("hub"), F.collect_set("print").alias("prints"))
    return grouped.where((F.size("prints") > 1) & (F.col("hub.off") <= near)).select(F.col("hub.print").alias("a"), F.explode("prints").alias("b")).where("a <> b")


def linked_prints(prints: DataFrame, max_bits: int, segments: int = 5, crowd: int = 256) -> DataFrame:
    """Links (a, b) that join every two of the distinct fingerprints ``print``
    that differ in at most ``max_bits`` bits, directly or over others that do."""
    if not 0 <= max_bits < segments:
        raise ValueError("max_bits must be less than the number of segments")
    chains, equal = _ring(segments, max_bits)
    keyed = _keyed(prints, chains, equal)
    sizes = keyed.groupBy("start", "key").count().where("count > 1")
    shared = stored(keyed.join(sizes, ["start", "key"]), "simhash-shared")
    return _compared(shared.where(F.col("count") <= crowd), chains, max_bits).union(
        _through_middles(shared.where(F.col("count") > crowd), chains, equal, max_bits)
    )


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3, max_bits: int = 2, segments: int = 5, crowd: int = 256
) -> DataFrame:
    """Every row of ``docs`` without its text, with its ``fingerprint``, its
    ``component`` (the smallest fingerprint it reaches over links) and
    ``component_id``, the smallest id in that component.

    A null text counts as empty. Texts without words have fingerprint zero and
    link like any other. Null ids are passed over when the smallest is taken; a
    component without ids has a null one. Columns of ``docs`` with the names of
    the results are replaced."""
    results = ("fingerprint", "component", "component_id")
    kept = [c for c in docs.columns if c != text and (c == doc_id or c not in results)]
    marked = stored(docs.select(*kept, per_text(partial(fingerprint, shingle=shingle), "long")(text).alias("fingerprint")), "simhash-prints")
    first = stored(marked.groupBy(F.col("fingerprint").alias("print")).agg(F.min(doc_id).alias("first_id")), "simhash-distinct")
    roots = connected_components(linked_prints(first.select("print"), max_bits, segments, crowd))
    rooted = first.join(roots, F.col("print") == F.col("node"), "left").select("print", "first_id", F.coalesce("root", "print").alias("component"))
    lowest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(lowest, "component").select(F.col("print").alias("fingerprint"), "component", "component_id")
    return marked.join(named, "fingerprint").select(*kept, *results)


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """One document of each group of near duplicates, with all its columns:
    the one with the smallest id. Rows that agree in id and text count as one
    document and stay or go together."""
    slim = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    marked = near_duplicates(slim, doc_id="id", **options).withColumn("row", F.struct(F.col("id").isNull(), "id", "text_hash"))
    first = marked.groupBy("component").agg(F.min("row").alias("first"))
    dropped = marked.join(first, "component").where("row <> first").select(F.col("id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash")).distinct()
    same = docs[doc_id].eqNullSafe(F.col("dropped_id")) & (F.xxhash64(docs[text]) == F.col("dropped_hash"))
    return docs.join(dropped, same, "left_anti")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word
    shingles, linked at two or fewer differing bits."""
    marked = near_duplicates(read_documents(spark, folder).select("doc_id", "text"), shingle=3, max_bits=2)
    return marked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
