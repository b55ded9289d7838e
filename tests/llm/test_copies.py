"""Copies, near copies and repeated passages, against brute force on small tables
made up for the tests."""

import hashlib
import random

import pytest
import xxhash

from spendmart.llm import exact_dedup, repeated_passages, simhash
from spendmart.llm.components import connected_components

ODD_TEXTS = [None, "", " \n", "one", "ONE", "one two", "a b c", "a b c", "a b c d", "é x\ty"]


def prose(rng, words):
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def plain_fingerprint(text, shingle=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    """Smallest id reachable, for {id: fingerprint}."""
    lowest = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return lowest


@pytest.mark.parametrize("crowd", [256, 1])
def test_near_duplicates_equal_brute_force(spark, crowd):
    rng = random.Random(1)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = prose(rng, 120).split()
        for _ in range(4):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    rows = list(enumerate(texts))
    found = {r["doc_id"]: r for r in simhash.near_duplicates(table(spark, rows), crowd=crowd).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == plain_components(prints, 2)


@pytest.mark.parametrize("crowd", [10_000, 1])
@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_join_all_close_fingerprints(spark, crowd, max_bits):
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(6)]
    words = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(25)}
    prints = spark.createDataFrame([(simhash._signed(w),) for w in words], "print long")
    links = simhash.linked_prints(prints, max_bits, crowd=crowd)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    signed = {simhash._signed(w): w for w in words}
    assert {i: roots.get(i, i) for i in signed} == plain_components(signed, max_bits)


def test_components_of_a_long_chain(spark):
    order = random.Random(3).sample(range(200), 200)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901), (901, 900), (5, 5)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert roots == {i: 0 for i in range(1, 200)} | {901: 900}


def test_one_document_of_each_near_duplicate_group_stays(spark):
    text = prose(random.Random(2), 300)
    rows = [(5, text), (3, text + " end"), (None, text), (7, "something else"), (None, "other words again")]
    docs = table(spark, rows).selectExpr("*", "doc_id AS component_id", "'x' AS row")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r["doc_id"] for r in kept.collect()))) == ["3", "7", "None"]
    assert simhash.drop_near_duplicates(docs.where("false")).count() == 0


@pytest.mark.parametrize("share", [0.5, 0.01])
def test_exact_duplicates_equal_brute_force(spark, share):
    texts = ODD_TEXTS + ["common"] * 40 + ["rare", "rare"]
    rows = list(enumerate(texts)) + [(49, "common"), (49, "common"), (None, "common"), (None, "lonely")]
    docs = table(spark, rows).selectExpr("*", "7 AS keep_id", "'s' AS row")
    found = exact_dedup.exact_duplicates(docs, share=share).collect()
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    assert len(found) == len(rows)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_hash[r["text_sha256"]]
        assert r["group_size"] == len(ids)
        assert r["keep_id"] == max((i for i in ids if i is not None), default=None)
        assert not r["kept"] or r["doc_id"] == r["keep_id"]
    assert sorted(r["text_sha256"] for r in found if r["kept"]) == sorted(by_hash)
    assert exact_dedup.drop_exact_duplicates(docs, share=share).count() == len(groups)
    assert exact_dedup.exact_duplicates(docs.where("false")).count() == 0


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(4)
    passages = [prose(rng, n) for n in (49, 50, 51, 90, 200)]
    rows = [(None, passages[4]), (2, passages[4]), (2, passages[3] + " " + passages[3])] + [(100 + i, t) for i, t in enumerate(ODD_TEXTS)]
    for i in range(40):
        rows.append((200 + i, " ".join([prose(rng, rng.randrange(30)), rng.choice(passages), prose(rng, rng.randrange(80)), rng.choice(passages)])))
    last = 1 << 63
    first = {}
    for i, text in rows:
        words = (text or "").encode().split()
        for at in range(len(words) - 49):
            window = tuple(words[at : at + 50])
            first[window] = min(first.get(window, last), last if i is None else i)
    expected = []
    for i, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 49):
            if first[tuple(words[at : at + 50])] < (last if i is None else i):
                gone |= set(range(at, at + 50))
        expected.append((str(i), len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()))
    found = repeated_passages.remove_repeated_passages(table(spark, rows).selectExpr("*", "1 AS place", "2 AS anchor"))
    assert sorted((str(r["doc_id"]), *r[1:]) for r in found.collect()) == sorted(expected)


def test_windows_that_agree_in_half_their_fingerprint_stay(spark):
    """Two texts made up for the test differ in their last word, but the low 32
    bits of their only windows' fingerprints are the same."""
    texts = [" ".join([*(f"w{i}" for i in range(49)), last]) for last in ("x197110", "x197530")]
    (one, *_, first), (other, *_, second) = map(repeated_passages.anchored_windows, texts)
    assert one == other and first != second and (first ^ second) % (1 << 32) == 0
    found = repeated_passages.remove_repeated_passages(table(spark, list(enumerate(texts)))).collect()
    assert {r["doc_id"]: (r["n_removed"], r["kept_text"]) for r in found} == {0: (0, texts[0]), 1: (0, texts[1])}
