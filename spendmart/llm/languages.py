"""Language of every word in texts that may switch between languages, by a
linear-chain conditional random field.

A word's features are its beginning and end, its letter n-grams and whether it is in the
lexicon of a language. Learned transitions tell how likely one language follows
another, and forward-backward gives each word's chances from all words around it.
A document's language is the one that most of its words are expected to be in.

Words are labelled with their document's language when the model learns. Runs of words
of several documents are put together, so that it also learns where languages switch.
It is fitted in one task to at most ``MAX_DOCUMENTS`` documents, a fixed draw by their
ids, and at most ``MAX_WORDS`` words of each."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmart.llm.storage import read_documents
from spendmart.llm.texts import per_text, word_hashes

MAX_DOCUMENTS = 800
MAX_WORDS = 128
#: Places that letter n-grams are hashed into; the lexicons' features come after them.
PLACES = 1 << 16
#: Words that are labelled together; a longer text is several such chains.
CHAIN = 64
#: Words of several texts that are labelled together.
GROUP = 1 << 17
STEPS = 20
RATE = 0.3
PENALTY = 1e-3
UNKNOWN = "und"
#: Bytes of a text that are labelled at a time, which bounds the memory a long text takes.
BLOCK = 1 << 20
#: ASCII letters become lower-case, everything else in ASCII a space.
LETTERS = bytes(c | 32 if 65 <= c & ~32 <= 90 else 32 if c < 128 else c for c in range(256))


def letters_of(text: str | None) -> Iterator[bytes]:
    """The text's words between spaces, in parts cut between words."""
    folded, start, space = (text or "").encode().translate(LETTERS), 0, re.compile(b" ")
    while start < len(folded):
        cut = space.search(folded, start + BLOCK)
        end = cut.start() if cut else len(folded)
        yield folded[start:end]
        start = end


def gram_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the n-grams of three and four bytes of each word with a space on both
    sides, so that its affixes are among them, for all words in a row; and where each
    word's places begin. Place 0 stands for none."""
    letters = np.frombuffer(b" " + b" ".join(words) + b"    ", np.uint8).astype(np.uint32)
    size = len(letters) - 3
    inner = letters[1 : size + 1] != 32
    three = letters[:size] << 16 | letters[1 : size + 1] << 8 | letters[2 : size + 2]
    four = three * np.uint32(0x01000193) + letters[3 : size + 3] + 1
    spread = [(g * np.uint32(0x9E3779B1)) >> np.uint32(16) for g in (three, four)]
    places = np.stack([np.where(inner, spread[0], 0), np.where(inner & (letters[2 : size + 2] != 32), spread[1], 0)], axis=1)
    starts = np.flatnonzero(letters[:size] == 32)[: len(words)]
    return places.ravel().astype(np.int32), 2 * starts


def chained(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Chain and place in it of every word of texts of these lengths, and the number of chains."""
    chains = -(-lengths // CHAIN)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(np.cumsum(chains) - chains, lengths) + within // CHAIN, within % CHAIN, int(chains.sum())


def forward_backward(scores: np.ndarray, present: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each label at each place of the chains, and how often labels are
    expected to follow each other. ``scores`` is (place, chain, label), ``present`` tells
    which places have a word, ``follow`` holds the transitions' weights."""
    likely = np.exp(scores - scores.max(axis=2, keepdims=True))
    step, every = np.exp(follow), np.ones((len(follow), len(follow)), np.float32)

    def shared(values: np.ndarray) -> np.ndarray:
        # The product holds each row's sum in all columns.
        return values / (values @ every)

    ahead, behind = np.empty_like(likely), np.ones_like(likely)
    ahead[0] = shared(likely[0])
    for t in range(1, len(likely)):
        ahead[t] = shared((ahead[t - 1] @ step) * likely[t])
    pairs = np.zeros_like(step)
    for t in range(len(likely) - 2, -1, -1):
        after = likely[t + 1] * behind[t + 1]
        before = after @ step.T
        here = present[t + 1, :, None]
        pairs += ((here * ahead[t] / ((ahead[t] * before) @ every)).T @ after) * step
        behind[t] = np.where(here, shared(before), 1)
    return shared(ahead * behind), pairs


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    follow: np.ndarray
    #: Hashes of the lexicons' words in order, and the language each is typical of.
    lexicon: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    typical: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def places(self, words: list[bytes], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words' n-gram places, where each word's begin, and its lexicon's place."""
        found = np.searchsorted(self.lexicon, hashes)
        listed = np.append(self.lexicon, np.uint64(0))[found] == hashes
        entry = np.where(listed, np.append(self.typical, 0)[found], len(self.languages))
        return *gram_features(words), PLACES + entry

    def scores(self, grams: np.ndarray, starts: np.ndarray, lexical: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.weights[grams], starts, axis=0) + self.weights[lexical]

    def chances(self, words: list[bytes], lengths: list[int]) -> np.ndarray:
        """Chance of each language for each word of texts of these lengths, in a row."""
        hashes = word_hashes(words)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        distinct = [words[i] for i in first.tolist()]
        scores = self.scores(*self.places(distinct, hashes[first]))[which]
        chain, place, count = chained(np.array(lengths))
        laid = np.zeros((min(CHAIN, max(lengths)), count, len(self.languages)), np.float32)
        present = np.zeros(laid.shape[:2], bool)
        laid[place, chain], present[place, chain] = scores, True
        return forward_backward(laid, present, self.follow)[0][place, chain]

    def label(self, texts: pd.Series) -> pd.DataFrame:
        """For each text the language that most words are expected to be in, their share,
        and the language and length of every run of words in one language."""
        shares = np.zeros((len(texts), len(self.languages)))
        labels = [[] for _ in range(len(texts))]
        held, size = [], 0

        def settle() -> None:
            chances = self.chances([w for _, words in held for w in words], [len(words) for _, words in held])
            likeliest, end = chances.argmax(axis=1), 0
            for i, words in held:
                start, end = end, end + len(words)
                shares[i] += chances[start:end].sum(axis=0)
                labels[i].append(likeliest[start:end])

        for i, text in enumerate(texts if self.languages else []):
            for part in letters_of(text):
                if words := part.split():
                    held.append((i, words))
                    size += len(words)
                if size >= GROUP:
                    settle()
                    held, size = [], 0
        if held:
            settle()
        return pd.DataFrame([self._summary(s, found) for s, found in zip(shares, labels)], columns=["lang_pred", "score", "run_langs", "run_words"])

    def _summary(self, shares: np.ndarray, labels: list[np.ndarray]) -> tuple[str, float, list[str], np.ndarray]:
        if not labels:
            return UNKNOWN, 0.0, [], np.zeros(0, np.int64)
        found = np.concatenate(labels)
        first = np.flatnonzero(np.diff(found, prepend=-1))
        best = int(shares.argmax())
        lengths = np.diff(np.append(first, len(found)))
        return self.languages[best], float(min(shares[best] / shares.sum(), 1.0)), [self.languages[k] for k in found[first].tolist()], lengths


def typical_words(words: np.ndarray, labels: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words that occur five times or more and mostly in one
    language, in order, and that language."""
    distinct, which = np.unique(words, return_inverse=True)
    uses = np.bincount(which * count + labels, minlength=len(distinct) * count).reshape(-1, count)
    shares = uses / np.maximum(uses.sum(axis=0), 1)
    typical = (uses.sum(axis=1) >= 5) & (shares.max(axis=1) >= 0.6 * shares.sum(axis=1))
    return distinct[typical], shares.argmax(axis=1)[typical]


def fit_model(texts: list[bytes], labels: np.ndarray, languages: list[str], seed: int = 0) -> LanguageModel:
    """Fit to texts of lower-case words between spaces and the numbers of their languages."""
    rng = np.random.default_rng(seed)
    # Runs of 5 to 60 words, dealt anew, so that languages follow each other.
    runs = []
    for text, label in zip(texts, labels.tolist()):
        words = text.split()
        while words:
            size = int(rng.integers(5, 61))
            runs.append((words[:size], label))
            words = words[size:]
    order = rng.permutation(len(runs))
    words = [w for i in order for w in runs[i][0]]
    truth = np.concatenate([np.full(len(runs[i][0]), runs[i][1]) for i in order])
    count, hashes = len(languages), word_hashes(words)
    model = LanguageModel(languages, np.zeros((PLACES + count + 1, count), np.float32), np.zeros((count, count), np.float32))
    model.lexicon, model.typical = typical_words(hashes, truth, count)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    grams, starts, lexical = model.places([words[i] for i in first.tolist()], hashes[first])
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(starts, len(grams))))

    chain, place, chains = chained(np.array([len(words)]))
    laid, present = np.zeros((CHAIN, chains, count), np.float32), np.zeros((CHAIN, chains), bool)
    present[place, chain] = True
    actual = np.eye(count, dtype=np.float32)[truth]
    joined = chain[1:] == chain[:-1]
    followed = np.bincount((truth[:-1] * count + truth[1:])[joined], minlength=count * count).reshape(count, count)
    squares = [np.full_like(model.weights, 1e-8), np.full_like(model.follow, 1e-8)]
    for _ in range(STEPS):
        laid[place, chain] = model.scores(grams, starts, lexical)[which]
        chances, pairs = forward_backward(laid, present, model.follow)
        missing = actual - chances[place, chain]
        by_word = np.stack([np.bincount(which, missing[:, k], len(first)) for k in range(count)], axis=1)
        gradient = np.stack([np.bincount(grams, by_word[owner, k], len(model.weights)) for k in range(count)], axis=1)
        np.add.at(gradient, lexical, by_word)
        gradient[0] = 0
        for weights, upward, seen in zip((model.weights, model.follow), (gradient, followed - pairs), squares):
            upward = upward / len(words) - PENALTY / len(words) * weights
            seen += np.square(upward)
            weights += RATE * upward / np.sqrt(seen)
    return model


def train_language_model(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, max_words: int = MAX_WORDS) -> LanguageModel:
    """Fit to ``docs`` (doc_id, lang, text), as many of each language as far as there are.
    Rows without a language are passed over. Without any, every text is ``und``."""
    known = docs.where("lang is not null")
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((PLACES + 1, 0), np.float32), np.zeros((0, 0), np.float32))
    each = -(-max_documents // len(languages))
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = known.select("doc_id", "lang").withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= each).select("doc_id").distinct()

    def some_words(text: str | None) -> bytes:
        """Words from the text's start, middle and end."""
        words = b"".join(letters_of(text)).split()
        third, last = max_words // 3, max(len(words) - max_words // 3, 0)
        middle = max(len(words) // 2 - third // 2, 0)
        return b" ".join(words if len(words) <= max_words else words[:third] + words[middle : middle + third] + words[last:])

    # At most max_documents ids, so they can be broadcast.
    examples = known.join(F.broadcast(ids), "doc_id").select("doc_id", "lang", per_text(some_words, "binary")("text").alias("words"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "lang"], kind="stable")
        rows = rows[rows["words"].str.len() > 0]
        labels = rows["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy(dtype=np.int64)
        model = fit_model(list(rows["words"]), labels, languages)
        arrays = [model.weights, model.follow, model.lexicon, model.typical]
        return pd.DataFrame({"arrays": [[a.tobytes() for a in arrays]]})

    fitted = examples.groupBy().applyInPandas(fit, "arrays array<binary>").first()["arrays"]
    weights, follow, lexicon, typical = (np.frombuffer(a, t) for a, t in zip(fitted, (np.float32, np.float32, np.uint64, np.int64)))
    return LanguageModel(languages, weights.reshape(-1, len(languages)), follow.reshape(-1, len(languages)), lexicon, typical)


def with_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Every row of ``docs`` without its text, with its language ``lang_pred`` and that language's
    expected share of the words as ``score``, and the runs of words in one language:
    ``run_langs`` and ``run_words``, their number of words. A null text and one without a letter
    are ``und`` with score 0. Columns of ``docs`` with the names of the results are replaced."""

    @F.pandas_udf("lang_pred string, score double, run_langs array<string>, run_words array<long>")
    def labelled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.concat([model.label(texts[i : i + 1024]) for i in range(0, len(texts), 1024)])

    results = ("lang_pred", "score", "run_langs", "run_words")
    kept = [c for c in docs.columns if c != text and c not in results]
    # Signs beyond ASCII stand among the words, too; only a text with a letter has a language.
    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    return docs.select(*kept, labelled(lettered).alias("found")).select(*kept, "found.*")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents by the checksum of their id, kept for testing;
    false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that has not seen the held-out quarter."""
    docs = read_documents(spark, folder).select("doc_id", "lang", "text")
    model = train_language_model(docs.where(~is_held_out()))
    found = with_languages(docs.select("doc_id", "text", is_held_out().alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "run_langs", "run_words")
