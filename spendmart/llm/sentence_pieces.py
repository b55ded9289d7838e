"""Encoding texts with a SentencePiece vocabulary, and back.

The unigram model cuts a text into the pieces whose scores add up highest. This is a
longest-path search, and such searches combine in max-plus algebra. So a giant text
needs no single long search: it is split into chunks, and for each chunk a small
matrix says what its best way is worth from each state at its start to each state at
its end. A state is how far the piece over the boundary reaches. The matrices combine
to the best state at each boundary, and then every chunk finds its own pieces.

Within a chunk, pieces never reach over the places where words begin, so words are
cut one by one and remembered.

Models made by pair merging have ranks for scores, and their encoding is not the
highest sum. Their words are merged by the library, and their chunks begin where words
do: there is one state at each boundary, and the rest is the same."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.llm.storage import read_documents, stored
from spendmart.llm.texts import per_text

SPACE = "▁"
#: Texts longer than this many characters are encoded in chunks.
CHUNK = 1 << 16
#: A character without meaning in texts stands for a text's own U+2581.
OWN_MARK = "\ufdd0"
#: Runs that no piece reaches out of: a word with the spaces before it, or a
#: single character that is in no piece.
WORDS = re.compile(rf"{SPACE}+[^{SPACE}\n{OWN_MARK}]*|[\n{OWN_MARK}]|[^{SPACE}\n{OWN_MARK}]+")
ANYTHING = re.compile(r"(?s).+")
#: Texts that are encoded or decoded at a time, which bounds a task's memory.
BATCH = 250
#: Words a process remembers.
REMEMBERED = 50_000
#: Below the lowest score: what a character costs that is in no piece.
UNKNOWN = 10.0
NEVER = float("-inf")


@dataclass
class PieceModel:
    """Pieces with their ids and scores, and the ids of the 256 bytes, which
    spell characters that no piece has. ``merging`` is the model file's content if
    it merges pairs."""

    pieces: dict[str, tuple[int, float]]
    bytes: list[int]
    names: list[str]
    words: re.Pattern = WORDS
    merging: bytes | None = None
    #: Ids of known words as bytes, and the words' scores.
    known: dict[str, bytes] = field(default_factory=dict)
    worth: dict[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.pieces))
        self.unknown = min(score for _, score in self.pieces.values()) - UNKNOWN
        self.starts = {p[:n] for p in self.pieces for n in range(1, len(p) + 1)}
        self.spelled = [name.replace(SPACE, " ").encode() for name in self.names]
        for value, piece in enumerate(self.bytes):
            self.spelled[piece] = bytes((value,))
        self.merger = sentencepiece.SentencePieceProcessor(model_proto=self.merging) if self.merging else None

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "bytes": self.bytes, "names": self.names, "words": self.words, "merging": self.merging}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """From a model file whose vocabulary has all bytes."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.vocab_size())
        names = [model.id_to_piece(i) for i in every]
        spelled = {int(names[i][1:-1], 16): i for i in every if model.is_byte(i)}
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = {names[i]: (i, model.get_score(i)) for i in plain}
        apart = all(b != SPACE or a == SPACE for p in pieces for a, b in zip(p, p[1:])) and not any("\n" in p for p in pieces)
        ranked = all(score == int(score) for _, score in pieces.values())
        return cls(pieces, [spelled[b] for b in range(256)], names, WORDS if apart else ANYTHING, model.serialized_model_proto() if ranked else None)

    def search(self, text: str, last_start: int) -> tuple[list[float], list[int]]:
        """For every position, the score of the best way there from the text's
        start, and where its last piece starts. Pieces start before
        ``last_start``. Of equally good ways, the one with the longest last piece
        is taken."""
        best, back = [NEVER] * (len(text) + 1), [0] * (len(text) + 1)
        best[0] = 0.0
        for start in range(min(last_start, len(text))):
            if (so_far := best[start]) == NEVER:
                continue
            end = start + 1
            if text[start:end] not in self.pieces and so_far + self.unknown > best[end]:
                best[end], back[end] = so_far + self.unknown, start
            while end <= len(text) and (piece := text[start:end]) in self.starts:
                if (found := self.pieces.get(piece)) and so_far + found[1] > best[end]:
                    best[end], back[end] = so_far + found[1], start
                end += 1
        return best, back

    def way(self, text: str, last_start: int | None = None) -> tuple[float, list[int]]:
        """Score and ids of the best pieces for the whole text."""
        best, back = self.search(text, len(text) if last_start is None else last_start)
        ids: list[int] = []
        at = len(text)
        while at:
            piece = text[back[at] : at]
            known = self.pieces.get(piece)
            ids += [known[0]] if known else [self.bytes[b] for b in reversed(_shown(piece).encode())]
            at = back[at]
        return best[-1], ids[::-1]

    def _merged(self, words: list[str]) -> list[list[int]]:
        """Ids of words by pair merging. The library puts a space before what it
        encodes; a line break keeps it apart from the word, and both are dropped."""
        ids = self.merger.encode(["\n" + w.replace(SPACE, " ") for w in words], num_threads=1)
        own = [self.bytes[b] for b in SPACE.encode()]
        return [own if w == OWN_MARK else found[2:] for w, found in zip(words, ids)]

    def _learn(self, words: Iterable[str]) -> None:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
            self.worth.clear()
        new = [w for w in set(words) if w not in self.known]
        if self.merger:
            found = self._merged(new)
        else:
            ways = [self.way(w) for w in new]
            self.worth.update((w, score) for w, (score, _) in zip(new, ways))
            found = [ids for _, ids in ways]
        self.known.update((w, array("i", ids).tobytes()) for w, ids in zip(new, found))

    def _encode_marked(self, texts: list[str]) -> list[np.ndarray]:
        words = [self.words.findall(text) for text in texts]
        self._learn(chain.from_iterable(words))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), dtype=np.int32) for w in words]

    def _score(self, text: str) -> float:
        words = self.words.findall(text)
        self._learn(words)
        return sum(map(self.worth.__getitem__, words))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the text's pieces; an empty or null text has none."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The same for each of several texts, which is faster."""
        return self._encode_marked([marked(text) for text in texts])

    def decode(self, ids: np.ndarray) -> str:
        """The text that the pieces spell."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode()[1:]

    def split(self, text: str, chunk: int) -> list[tuple[str, int]]:
        """Chunks of about ``chunk`` characters, each with the characters that a
        piece may reach into behind it, and its size without them."""
        starts = range(0, len(text), chunk)
        if self.merger:
            taken, starts = -chunk, []
            for word in self.words.finditer(text):
                if word.start() >= taken + chunk:
                    starts.append(taken := word.start())
        return [(text[a : b + self.longest - 1], b - a) for a, b in zip(starts, [*starts[1:], len(text)])]

    def _cuts(self, chunk: str, size: int) -> tuple[int, int] | None:
        """First and last place in the chunk that no piece reaches over."""
        starts = [m.start() for m in self.words.finditer(chunk) if 0 < m.start() <= size]
        return (starts[0], starts[-1]) if starts else None

    def transfer(self, chunk: str, size: int) -> np.ndarray:
        """Best score from each state at the chunk's start to each at its end,
        for a chunk of ``size`` characters and those that follow it."""
        matrix = np.full((self.longest, self.longest), NEVER)
        if self.merger:
            matrix[0, 0] = 0.0
            return matrix
        if (cuts := self._cuts(chunk, size)) is None:
            for state in range(min(self.longest, size)):
                reached = self.search(chunk[state:], size - state)[0][size - state :]
                matrix[state, : len(reached)] = reached[: self.longest]
            for state in range(size, self.longest):
                matrix[state, state - size] = 0.0
            return matrix
        first, last = cuts
        middle = self._score(chunk[first:last])
        ending = np.full(self.longest, NEVER)
        reached = self.search(chunk[last:], size - last)[0][size - last :][: self.longest]
        ending[: len(reached)] = reached
        for state in range(min(self.longest, first + 1)):
            matrix[state] = self.way(chunk[state:first])[0] + middle + ending
        return matrix

    def encode_chunk(self, chunk: str, size: int, state: int, end: int) -> np.ndarray:
        """Ids of the pieces that start in the chunk, between its two states."""
        if self.merger:
            return self._encode_marked([chunk[:size]])[0]
        if state >= size:
            return np.zeros(0, np.int32)
        if (cuts := self._cuts(chunk, size)) is None or cuts[0] < state:
            return np.array(self.way(chunk[state : size + end], size - state)[1], np.int32)
        first, last = cuts
        before, after = self.way(chunk[state:first])[1], self.way(chunk[last : size + end], size - last)[1]
        return np.concatenate([before, *self._encode_marked([chunk[first:last]]), after]).astype(np.int32)


def marked(text: str | None) -> str:
    """The text with its spaces marked, and one more before it. A marking
    character that it has itself is spelled in bytes, so nothing is lost."""
    return SPACE + text.replace(SPACE, OWN_MARK).replace(" ", SPACE) if text else ""


def _shown(piece: str) -> str:
    return piece.replace(OWN_MARK, SPACE)


def combined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Transfer matrix of two neighbouring chunks: their max-plus product."""
    return (first[:, :, None] + second[None, :, :]).max(axis=1)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """State at each chunk's start, and at last the text's end, on the best way."""
    reached = [np.where(np.arange(len(matrices[0])) == 0, 0.0, NEVER)]
    for matrix in matrices:
        reached.append((reached[-1][:, None] + matrix).max(axis=0))
    states = [0]
    for before, matrix in zip(reached[-2::-1], reversed(matrices)):
        states.append(int((before + matrix[:, states[-1]]).argmax()))
    return states[::-1]


def _encode_giants(giants: DataFrame, model: PieceModel, chunk: int) -> DataFrame:
    """(text_hash, ids) for distinct long texts (text_hash, text)."""

    def split(text: str) -> list[dict]:
        return [{"size": size, "text": part} for part, size in model.split(marked(text), chunk)]

    @F.pandas_udf("array<double>")
    def transfers(texts: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([model.transfer(t, s).ravel() for t, s in zip(texts, sizes)], dtype=object)

    @F.pandas_udf("array<int>")
    def states(groups: pd.Series) -> pd.Series:
        side = model.longest
        return pd.Series([boundary_states([np.asarray(m).reshape(side, side) for m in group]) for group in groups], dtype=object)

    @F.pandas_udf("array<int>")
    def pieces(texts: pd.Series, sizes: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([model.encode_chunk(*row) for row in zip(texts, sizes, starts, ends)], dtype=object)

    def in_order(name: str) -> F.Column:
        return F.transform(F.array_sort(F.collect_list(F.struct("part", name))), lambda x: x[name])

    cut = per_text(split, "array<struct<size:int,text:string>>")
    chunks = stored(giants.select("text_hash", F.posexplode(cut("text")).alias("part", "chunk")).select("text_hash", "part", "chunk.*"), "piece-chunks")
    matrices = chunks.select("text_hash", "part", transfers("text", "size").alias("matrix"))
    along = matrices.groupBy("text_hash").agg(in_order("matrix").alias("matrices")).select("text_hash", states("matrices").alias("states"))
    placed = chunks.join(along, "text_hash").select(
        "text_hash", "part", pieces("text", "size", F.get("states", "part"), F.get("states", F.col("part") + 1)).alias("ids")
    )
    return placed.groupBy("text_hash").agg(F.flatten(in_order("ids")).alias("ids"))


def encoded_column(model: PieceModel):
    """Column function from texts of ordinary length to their ids."""

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for i in range(0, max(1, len(texts)), BATCH):
                yield pd.Series(model.encode_all(texts[i : i + BATCH]), dtype=object)

    return encoded


def encode_documents(docs: DataFrame, model: PieceModel, text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """``docs`` with the ``ids`` of their texts' pieces; an empty or null text has
    none. A column of ``docs`` named ``ids`` is replaced."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"))
    short = rows.where(F.coalesce(F.length("text"), F.lit(0)) <= chunk).select("row", encoded_column(model)("text").alias("ids"))
    long = rows.where(F.length("text") > chunk).withColumn("text_hash", F.sha2("text", 256))
    giants = _encode_giants(long.select("text_hash", "text").dropDuplicates(["text_hash"]), model, chunk)
    both = short.union(long.join(giants, "text_hash").select("row", "ids"))
    return both.select(*[f"row.{c}" for c in docs.columns if c != "ids"], "ids")


def decoded_column(model: PieceModel):
    """Column function from ids to the text they spell."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            for i in range(0, max(1, len(ids)), BATCH):
                yield pd.Series([None if x is None else model.decode(x) for x in ids[i : i + BATCH]], dtype=object)

    return decoded


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Number of pieces of every document, a hash of their ids, and whether they
    spell the document again. The vocabulary is a SentencePiece model file, by
    default the one in the folder that ``TOKENIZER_DIR`` names."""
    model = PieceModel.read(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_documents(read_documents(spark, folder).select("doc_id", "text"), model)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_pieces"),
        F.xxhash64("ids").alias("ids_hash"),
        (decoded_column(model)("ids") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )
