"""Licence notices in texts, by likeness to templates.

Any run of words may be a licence notice. It matches a template if the Dice
coefficient of their word pairs is high enough and it has the words that name the
licence and its version. The search starts and ends at word pairs of the template,
and two bounds prune it: a run can only match a template of about its own size, and
it must have enough of the template's pairs."""

from __future__ import annotations

import heapq
import re
from bisect import bisect
from collections import Counter
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.llm.license_templates import TEMPLATES
from spendmart.llm.storage import read_documents
from spendmart.llm.texts import per_text

LIKENESS = 0.8
FOUND = "array<struct<license:string,likeness:double,start:int,end:int>>"
WORD = re.compile(r"\w+")


def word_pairs(text: str) -> list[tuple[str, str]]:
    """Pairs of neighbouring words, lower-cased and without punctuation."""
    words = WORD.findall(text.lower())
    return list(zip(words, words[1:]))


class Template(NamedTuple):
    name: str
    pairs: Counter
    size: int
    #: Pairs that every notice of this licence has.
    naming: frozenset


@cache
def _templates() -> tuple[list[Template], dict[tuple[str, str], list[tuple[int, int]]]]:
    """All templates, and for each word pair the templates that have it and how often."""
    templates = []
    where: dict[tuple[str, str], list[tuple[int, int]]] = {}
    for i, (name, text, phrases) in enumerate(TEMPLATES):
        pairs = Counter(word_pairs(text))
        templates.append(Template(name, pairs, pairs.total(), frozenset(p for phrase in phrases for p in word_pairs(phrase))))
        for pair, count in pairs.items():
            where.setdefault(pair, []).append((i, count))
    return templates, where


def _best_run(pairs: list, hits: list[int], at: int, template: Template, least: float, stop: int) -> tuple[int, float, int] | None:
    """The best run from the pair at ``hits[at]`` that ends before the word
    ``stop``: its evidence, likeness and last pair. The evidence is the number of
    shared pairs less those that only the run or only the template has, so a whole
    text counts for more than a short notice inside it."""
    size, first = template.size, hits[at]
    end = min(stop - 1, first + int(size * (2 - least) / least + 1e-9))
    fewest = size * least / (2 - least) - 1e-9
    if bisect(hits, end - 1, at) - at < fewest:
        return None
    best = None
    held: Counter = Counter()
    missing = set(template.naming)
    shared = 0
    for k in range(at, len(hits)):
        last = hits[k]
        if last >= end or shared == size:
            break
        pair = pairs[last]
        held[pair] += 1
        if held[pair] <= template.pairs[pair]:
            shared += 1
            missing.discard(pair)
            total = last - first + 1
            likeness = 2 * shared / (total + size)
            if not missing and likeness >= least:
                run = (3 * shared - total - size, likeness, last)
                if best is None or run[:2] > best[:2]:
                    best = run
    return best


def find_licenses(text: str | None, least: float = LIKENESS) -> list[tuple[str, float, int, int]]:
    """(licence, likeness, start, end) of all notices, by where they stand;
    positions are in characters. Of runs that overlap, the one with the most
    evidence counts. A null text has none."""
    if not text:
        return []
    templates, where = _templates()
    words = [w.lower() for w in WORD.findall(text)]
    pairs = list(zip(words, words[1:]))
    present = where.keys() & set(pairs)
    possible: Counter = Counter()
    for pair in present:
        for t, count in where[pair]:
            possible[t] += count
    likely = [t for t, n in possible.items() if n >= templates[t].size * least / (2 - least) - 1e-9 and templates[t].naming <= present]
    if not likely:
        return []
    known = [i for i, pair in enumerate(pairs) if pair in present]
    hits = {t: [i for i in known if pairs[i] in templates[t].pairs] for t in likely}
    runs: list[tuple] = []

    def add(t: int, at: int, stop: int) -> None:
        if run := _best_run(pairs, hits[t], at, templates[t], least, stop):
            evidence, likeness, last = run
            heapq.heappush(runs, (-evidence, -likeness, hits[t][at], t, at, last))

    for t in likely:
        for at in range(len(hits[t])):
            add(t, at, len(words))
    taken: list[tuple[int, int, str, float]] = []  # first and last word of each notice, in order
    while runs:
        _, likeness, first, t, at, last = heapq.heappop(runs)
        after = bisect(taken, first, key=lambda s: s[0])
        if after and taken[after - 1][1] >= first:
            continue
        if after < len(taken) and taken[after][0] <= last + 1:
            add(t, at, taken[after][0])  # a shorter run may fit in before it
        else:
            taken.insert(after, (first, last + 1, templates[t].name, -likeness))
    places = [m.span() for m in WORD.finditer(text)]
    return [(name, likeness, places[first][0], places[last][1]) for first, last, name, likeness in taken]


def with_licenses(docs: DataFrame, text: str = "text", result: str = "licenses") -> DataFrame:
    """``docs`` with the notices found in their texts. A column that has the
    name of the result is replaced."""
    return docs.withColumn(result, per_text(find_licenses, FOUND)(text))


def _listed(found: str) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["license"], s["start"], s["end"])), ",")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document, and the likeliest of them."""
    found = with_licenses(read_documents(spark, folder).select("doc_id", "text")).drop("text")
    likeliest = F.reverse(F.array_sort(F.transform("licenses", lambda s: F.struct(s["likeness"], s["license"]))))
    return found.select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.get(likeliest, F.lit(0))["license"].alias("license"),
        F.get(likeliest, F.lit(0))["likeness"].alias("likeness"),
        _listed("licenses").alias("spans"),
    )
