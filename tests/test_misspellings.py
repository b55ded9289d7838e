"""Likely misspellings, against a comparison of every two values."""

import random
import re
import unicodedata
from collections import Counter
from itertools import combinations

from helpers import data_dir

from spendmart.model import MISSING_TOKENS, WHITESPACE_CLASS
from spendmart.operators.similarity import pairs_within_edits
from spendmart.plans.misspellings import CATEGORIES, misspelt_values


def distance(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def test_pairs_equal_brute_force(spark):
    rng = random.Random(2)
    texts = {"", "a", "é", "ab", "𝄞b"} | {"".join(rng.choices("abé ", k=rng.randrange(1, 8))) for _ in range(150)}
    rows = [(group, text) for group in "xy" for text in texts] + [("x", None)]
    found = pairs_within_edits(spark.createDataFrame(rows, "g string, t string"), "t", ["g"]).collect()
    expected = {(g, *sorted(p, key=str.encode), d) for g in "xy" for p in combinations(texts, 2) if (d := distance(*p)) <= 2}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_misspelt_values_of_the_raw_records(spark):
    folder = data_dir("sf0.01")
    space = re.compile(WHITESPACE_CLASS.replace(r"\x{85}\p{Z}", "\x85\xa0  -     　 ") + "+")
    rows, expected = spark.read.parquet(f"{folder}/spend_raw.parquet").select(*CATEGORIES).collect(), set()
    for name in CATEGORIES:
        counts = Counter()
        for row in rows:
            if row[name] and row[name] not in MISSING_TOKENS:
                counts[space.sub(" ", unicodedata.normalize("NFC", row[name]).lower()).strip(" ")] += 1
        for a, b in combinations(sorted(filter(None, counts), key=str.encode), 2):
            if (edits := distance(a, b)) <= 2:
                value, meant = (a, b) if counts[a] < counts[b] else (b, a)
                expected.add((name, value, meant, edits, counts[value], counts[meant]))
    assert {tuple(r) for r in misspelt_values(spark, folder).collect()} == expected and expected
