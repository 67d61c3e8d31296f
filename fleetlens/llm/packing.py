"""Packing documents into training sequences of nearly equal length.

Every document is encoded, cut into full sequences and a rest, and the rests of many documents share
sequences. They are dealt by multiway differencing (Karmarkar and Karp): each piece starts as a
partition of its own, and the two partitions with the largest imbalance are merged again and again,
the fullest sequence of one onto the emptiest of the other, until one partition is left whose
sequences differ by a few ids. If any of them exceeds the capacity, the pieces are dealt again over
one more sequence.

All of this happens where a document is read, in groups of a fixed number of sequences, so nothing
is shuffled and a task holds a few hundred pieces at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tokens import WordEncoder

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_NAMES = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
_KINDS = [*[pa.int64()] * 6, pa.binary()]
_SEQUENCES_PER_TASK = 1 << 36


def differencing(sizes: list[int], ways: int) -> list[list[int]]:
    """Deal items over ``ways`` sets with nearly equal sums; returns the item numbers of each set."""
    heap = []
    for i, size in enumerate(sizes):
        # a partition lists its non-empty sets, fullest first, as (sum, items); items form a tree
        heap.append((-size, i, [(size, i)]))
    heapq.heapify(heap)
    number = len(sizes)
    while len(heap) > 1:
        (_, _, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        over = max(0, len(a) + len(b) - ways)  # so many sets of each meet another; the rest stay apart
        met = [(x[0] + y[0], (x[1], y[1])) for x, y in zip(a[len(a) - over:], reversed(b[len(b) - over:]))]
        merged = sorted([*a[:len(a) - over], *b[:len(b) - over], *met], key=lambda s: -s[0])
        least = merged[-1][0] if len(merged) == ways else 0
        heapq.heappush(heap, (least - merged[0][0], number, merged))
        number += 1
    sets = []
    for _, tree in heap[0][2] if heap else []:
        items, open_nodes = [], [tree]
        while open_nodes:
            node = open_nodes.pop()
            open_nodes.extend(node) if isinstance(node, tuple) else items.append(node)
        sets.append(sorted(items))
    return sets


def deal(sizes: list[int], capacity: int) -> list[list[int]]:
    """As few sets as differencing needs to keep every sum within ``capacity``."""
    ways = max(1, -(-sum(sizes) // capacity))
    while True:
        sets = differencing(sizes, ways)
        if all(sum(sizes[i] for i in s) <= capacity for s in sets):
            return sets
        ways += 1


class _Packer:
    """Collects the pieces of documents and gives out groups of filled sequences."""

    def __init__(self, capacity: int, group: int, largest: int, first_sequence: int):
        self._capacity, self._largest = capacity, largest
        # A little room lets differencing fit the pieces without another sequence.
        self._full = group * capacity - group * capacity // 100
        self._next = first_sequence
        self._waiting: list[tuple] = []
        self._sum = 0
        self.rows: list[tuple] = []

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.rows.append((doc_id, start, len(ids), total, self._next, offset, ids.tobytes()))
            offset += len(ids)
        self._next += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        total, whole = len(ids), len(ids) // self._capacity * self._capacity
        for start in range(0, whole, self._capacity):
            self._place([(doc_id, start, total, ids[start:start + self._capacity])])
        cuts = [*range(whole, total, self._largest), total]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if self._sum + b - a >= self._full:  # fill this group exactly; what is left opens the next
                middle = a + self._full - self._sum
                self._keep(doc_id, a, total, ids[a:middle])
                self.flush()
                a = middle
            self._keep(doc_id, a, total, ids[a:b])

    def _keep(self, doc_id: int | None, start: int, total: int, ids: np.ndarray) -> None:
        if len(ids):
            self._waiting.append((doc_id, start, total, ids))
            self._sum += len(ids)

    def flush(self) -> None:
        if self._waiting:
            for members in deal([len(p[3]) for p in self._waiting], self._capacity):
                self._place([self._waiting[i] for i in members])
        self._waiting, self._sum = [], 0


def _pack(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, capacity: int, group: int,
          largest: int) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(tokenizer_file)
    packer = _Packer(capacity, group, largest, TaskContext.get().partitionId() * _SEQUENCES_PER_TASK)

    def taken() -> pa.RecordBatch:
        rows, packer.rows = packer.rows, []
        return pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), _KINDS)], names=_NAMES)

    for batch in batches:
        for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1), end_id)):
            packer.add(doc_id, ids)
            if len(packer.rows) > 1000:
                yield taken()
    packer.flush()
    if packer.rows:
        yield taken()


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024, group: int = 64,
         largest: int = 128) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` ids.

    Returns a row for each piece of a document: where it starts in its document and how long it is,
    the document's number of ids, its sequence and the place there, and the ``ids`` themselves
    (little-endian unsigned 32-bit integers). Pieces of one sequence lie side by side from 0. A
    sequence is as long as its pieces; a trainer pads it to ``capacity``.

    Each document ends with ``end_id``, which is all that a null or empty text gives. Rows with equal
    ``doc_id``, or none, are packed as documents of their own. An empty table gives no rows. Other
    columns are ignored. ``group`` sequences share pieces of at most ``largest`` ids.
    """
    run = partial(_pack, tokenizer_file=tokenizer_file, end_id=end_id, capacity=capacity, group=group, largest=largest)
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(run, PIECE_SCHEMA)
