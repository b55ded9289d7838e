"""Packing documents into training sequences of several permitted lengths.

Documents are cut where they exceed the longest sequence, and the pieces are
placed best-fit, longest first: each goes into the open sequence that it leaves
the least room in. Where none has room, a new one is opened, in the length that
costs least for what it would hold if the waiting pieces filled it. In the end
every sequence shrinks to the shortest permitted length for its contents.

Lengths are in characters, and each piece takes one place more for its end mark.
Every task packs the documents that it reads, block by block: texts are not
moved between tasks, and a task holds one block at a time."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.llm.storage import read_documents

LENGTHS = (4096, 8192, 16384, 32768)
#: A block ends at so many pieces or characters.
BLOCK_PIECES = 8192
BLOCK_CHARS = 1 << 25
PLACED = "sequence_id long, capacity int, used int, doc_ids array<long>, starts array<long>, sizes array<int>"


def sequence_cost(length: int) -> float:
    """Work for a training sequence: its length, and attention's square term."""
    return length * (1.0 + length / 131072)


def pack_sizes(sizes: list[int], lengths: tuple[int, ...] = LENGTHS, cost: Callable[[int], float] = sequence_cost) -> list[tuple[int, list[int]]]:
    """(length, indexes of its pieces) of each sequence. No size may exceed the
    longest length. Equal sizes are placed in the order given."""
    waiting: dict[int, int] = defaultdict(int)
    for size in sizes:
        waiting[size] += 1
    # Bit n of these stands for a waiting size n and for open room n.
    sizes_waiting = sum(1 << size for size in waiting)
    rooms = 0
    open_at: dict[int, list[int]] = defaultdict(list)
    bins: list[tuple[int, list[int]]] = []

    def filled(room: int) -> int:
        """How much of ``room`` the waiting pieces fill, the longest first."""
        left = room
        while fitting := sizes_waiting & ((1 << left + 1) - 1):
            size = fitting.bit_length() - 1
            left -= size * min(waiting[size], left // size)
            left = min(left, size - 1) if left else 0
            if left == 0:
                break
        return room - left

    def opened(size: int) -> int:
        return min((n for n in lengths if n >= size), key=lambda n: (cost(n) / (size + filled(n - size)), n))

    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        waiting[size] -= 1
        if not waiting[size]:
            sizes_waiting ^= 1 << size
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            place = open_at[room].pop()
            if not open_at[room]:
                rooms ^= 1 << room
        else:
            room, place = opened(size), len(bins)
            bins.append((room, []))
        bins[place][1].append(i)
        if room > size:
            open_at[room - size].append(place)
            rooms |= 1 << (room - size)
    return [(min(n for n in lengths if n >= sum(sizes[i] for i in held)), held) for _, held in bins]


def _pieces(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[int | None, int, str]]:
    """(doc_id, start, text) of each piece; a text without characters is one."""
    for batch in batches:
        for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
            text = text or ""
            for start in range(0, max(1, len(text)), longest - 1):
                yield doc_id, start, text[start : start + longest - 1]


def pack_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", lengths: tuple[int, ...] = LENGTHS, with_texts: bool = True) -> DataFrame:
    """One row for each sequence: its ``capacity``, the places ``used``, and for
    each piece the document's id, where the piece starts there, its size with the
    end mark and, with ``with_texts``, its text. Null texts count as empty, and
    empty ones take one place. Other columns of ``docs`` are left out."""
    longest = max(lengths)

    def packed(block: list[tuple[int | None, int, str]], first_id: int) -> pa.RecordBatch:
        sizes = [len(piece) + 1 for _, _, piece in block]
        bins = pack_sizes(sizes, lengths)
        columns = [
            pa.array(range(first_id, first_id + len(bins)), pa.int64()),
            pa.array([capacity for capacity, _ in bins], pa.int32()),
            pa.array([sum(sizes[i] for i in held) for _, held in bins], pa.int32()),
            pa.array([[block[i][0] for i in held] for _, held in bins], pa.list_(pa.int64())),
            pa.array([[block[i][1] for i in held] for _, held in bins], pa.list_(pa.int64())),
            pa.array([[sizes[i] for i in held] for _, held in bins], pa.list_(pa.int32())),
        ]
        names = ["sequence_id", "capacity", "used", "doc_ids", "starts", "sizes"]
        if with_texts:
            columns.append(pa.array([[block[i][2] for i in held] for _, held in bins], pa.list_(pa.string())))
            names.append("texts")
        return pa.RecordBatch.from_arrays(columns, names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        block, chars = [], 0
        for piece in _pieces(batches, longest):
            block.append(piece)
            chars += len(piece[2])
            if len(block) == BLOCK_PIECES or chars >= BLOCK_CHARS:
                done = packed(block, next_id)
                next_id += done.num_rows
                yield done
                block, chars = [], 0
        if block:
            yield packed(block, next_id)

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(pack, PLACED + (", texts array<string>" if with_texts else ""))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences: which pieces of which documents each
    holds, and where they start."""
    return pack_documents(read_documents(spark, folder), with_texts=False)
