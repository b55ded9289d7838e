"""Phrases, spelling variants and languages of words, against brute force or held-out
accuracy on small tables made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from spendmart.llm import languages, phrases, spelling

TEXTS = "doc_id long, lang string, text string"


def plain_collocations(rows, min_count, top):
    found, totals = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                found[lang or "und"].update(" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, counts in found.items():
        often = {p: a for p, a in counts.items() if a >= min_count and " " in p}
        held = {q for p, a in often.items() for q in often if q != p and f" {q} " in f" {p} " and 100 * a >= 80 * often[q]}
        best = []
        for phrase in set(often) - held:
            words, a = phrase.split(" "), often[phrase]
            sides = [(counts[" ".join(words[:k])], counts[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, (left, right) = min((2_000_000 * a // sum(s), k, s) for k, s in enumerate(sides))
            best.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_collocations_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["The", "house", "é x", "of", "red", "white", "ÄPFEL", "new", "york"]
    rows = [(i, lang, "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t", ". ", "\n", "  "]) for _ in range(60))) for i, lang in enumerate(["en", "de", None] * 12)]
    rows += [(100, "en", None), (101, None, ""), (102, "fr", " .,"), (103, "en", "New York, new york! " * 40), (103, "en", "New York, new york! " * 40)]
    docs = spark.createDataFrame(rows, TEXTS)
    assert sorted(map(tuple, phrases.collocations(docs, min_count=4, top=30).collect())) == plain_collocations(rows, 4, 30)
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_blocks_lose_and_repeat_no_run_of_words():
    folded = b"aa bb\ncc dd ee ff gg\nhh ii jj kk " * 20

    def runs(block):
        found = Counter()
        for words, carried in phrases.word_blocks(folded, 4, block):
            for n, starts, _ in phrases.phrase_hashes(words, carried, "en", 4):
                found.update(b" ".join(words[i : i + n]) for i in starts.tolist())
        return found

    assert runs(7) == runs(50) == runs(1 << 20)


def test_summary_keeps_every_frequent_item():
    rng = np.random.default_rng(5)
    items = np.concatenate([np.repeat(np.arange(40, dtype=np.uint32), 30), rng.integers(1000, 1 << 31, 300_000).astype(np.uint32)])
    rng.shuffle(items)
    summary = phrases.Summary(len(items) // 30 + 1)
    for part in np.array_split(items, 50):
        summary.merge(*np.unique(part, return_counts=True))
    assert set(range(40)) <= set(summary.frequent(30).tolist())
    assert 0 < summary.error < 30 and len(summary.items) <= summary.capacity


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(7)
    words = {}
    for _ in range(60):
        word = "".join(rng.choices("aabcdéÿ×", k=rng.randrange(7, 10)))
        words[word] = rng.choice([2, 30, 400, 5000])
        for _ in range(4):
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "x", word[i] * 2]) + word[i + 1 :]
            words.setdefault(word, rng.choice([2, 3, 40]))
    words["z" * 3000], words["z" * 2999] = 2, 20

    def form(word):
        near = [w for w in words if one_edit(w, word)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        return (best if best and words[best] >= 10 * words[word] else None), len(near)

    forms = {w: form(w) for w in words}

    def root(word):
        return root(forms[word][0]) if forms[word][0] else word

    expected = {(w, f, root(w), words[w], near, words.get(f)) for w, (f, near) in forms.items()}
    found = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(found) == len(words) and set(map(tuple, found)) == expected


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Example EXAMPLE, exämple-exämple", "examples1examples", "short", None, "", "éXAMPLES", "éxamples"]
    counts = spelling.word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, word int")).collect()
    assert {tuple(r) for r in counts} == {("example", 2), ("exämple", 2), ("examples", 2), ("éxamples", 2)}
    empty = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(spelling.word_counts(empty)).collect() == []


# Made-up languages, each with words of its own syllables.
SYLLABLES = {"xa": "ka ro ti mu".split(), "xb": "schle gra ünd ber".split(), "xc": "ою жи на ст".split()}


def invented(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    rows = [(i, lang, invented(rng, lang, 80)) for i, lang in enumerate(["xa", "xb", "xc"] * 30)]
    rows += [(500, None, invented(rng, "xa", 50)), (501, "xa", None), (502, "xb", ""), (0, "xa", "ka ka")]
    return languages.train_language_model(spark.createDataFrame(rows, TEXTS))


def test_languages_of_unseen_texts(spark, model):
    rng = random.Random(13)
    rows = [(i, lang, invented(rng, lang, rng.choice([3, 40, 700]))) for i, lang in enumerate(["xa", "xb", "xc"] * 20)]
    found = languages.with_languages(spark.createDataFrame(rows, "doc_id long, score string, text string"), model).collect()
    assert sum(r["lang_pred"] == rows[r["doc_id"]][1] for r in found) >= 58
    assert all(0 <= r["score"] <= 1 and sum(r["run_words"]) == len(rows[r["doc_id"]][2].split()) for r in found)


def test_languages_within_a_text_and_odd_texts(spark, model):
    rng = random.Random(17)
    mixed = invented(rng, "xa", 30) + ", " + invented(rng, "xc", 50)
    texts = [mixed, None, "", "12 + 3 — ¿?", "ка\n" * 3, "a" * 100_000]
    found = languages.with_languages(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    assert found[0]["run_langs"] == ["xa", "xc"] and abs(found[0]["run_words"][0] - 30) <= 1 and found[0]["lang_pred"] == "xc"
    assert [(r["lang_pred"], r["score"]) for r in found[1:4]] == [("und", 0.0)] * 3
    assert found[5]["lang_pred"] in SYLLABLES


def test_without_labels_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, None, "some words")], TEXTS)
    for rows in (docs, docs.limit(0)):
        untrained = languages.train_language_model(rows)
        assert [r["lang_pred"] for r in languages.with_languages(docs, untrained).collect()] == ["und"]


def test_chances_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(19)
    scores, follow = rng.normal(size=(4, 1, 3)).astype(np.float32), rng.normal(size=(3, 3)).astype(np.float32)
    weights = np.zeros((4, 3))
    for labels in np.ndindex(3, 3, 3, 3):
        total = sum(scores[t, 0, k] for t, k in enumerate(labels)) + sum(follow[a, b] for a, b in zip(labels, labels[1:]))
        for t, k in enumerate(labels):
            weights[t, k] += np.exp(total)
    chances, _ = languages.forward_backward(scores, np.ones((4, 1), bool), follow)
    assert np.allclose(chances[:, 0], weights / weights.sum(axis=1, keepdims=True), atol=1e-5)
