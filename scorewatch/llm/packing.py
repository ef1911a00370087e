"""Packing of documents into training sequences of near-equal length by multiway differencing (Karmarkar-Karp)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.llm.tokens import encoder_for, shared_tokenizer

#: Pieces that are packed together; bounds a task's memory.
POOL = 1500


def _difference(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, list[list[int]]]:
    """`sizes` dealt over `windows`: the sums and the positions in each window.

    Each size starts as a partition of its own.  The two partitions with the largest imbalance merge, the fullest window
    of one with the emptiest of the other, until one is left.
    """
    joined: list[tuple[int, int]] = []
    heap = []
    for i, size in enumerate(sizes):
        sums, nodes = np.zeros(windows, np.int64), np.full(windows, -1, np.int64)
        sums[0], nodes[0] = size, i
        heap.append((-int(size), i, sums, nodes))
    heapq.heapify(heap)
    order = len(sizes)
    while len(heap) > 1:
        _, _, a, left = heapq.heappop(heap)
        _, _, b, right = heapq.heappop(heap)
        sums, right = a + b[::-1], right[::-1]
        nodes = np.maximum(left, right)
        both = np.flatnonzero((left >= 0) & (right >= 0))
        nodes[both] = len(sizes) + len(joined) + np.arange(len(both))
        joined += zip(left[both].tolist(), right[both].tolist())
        by_size = np.argsort(-sums, kind="stable")
        sums, nodes = sums[by_size], nodes[by_size]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), order, sums, nodes))
        order += 1
    members = []
    for node in heap[0][3]:
        found, todo = [], [int(node)] if node >= 0 else []
        while todo:
            x = todo.pop()
            if x < len(sizes):
                found.append(x)
            else:
                todo += joined[x - len(sizes)]
        members.append(found)
    return heap[0][2], members


def balanced_windows(sizes: np.ndarray, capacity: int, slack: int = 0) -> list[list[int]]:
    """Positions of `sizes` by window; the number of windows rises until none exceeds `capacity` by more than `slack`."""
    if not len(sizes):
        return []
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        sums, members = _difference(sizes, windows)
        if sums[0] <= capacity + slack:
            return [m for m in members if m]
        windows += max(1, windows // 200)


class _Sequences:
    """The sequences of one task; pieces are (id, start, token bytes, tokens of the document)."""

    def __init__(self, capacity: int, task: int):
        self.capacity, self.next_id, self.pool, self.rows = capacity, task << 36, [], []

    def add(self, doc_id, tokens: bytes) -> None:
        total, width = len(tokens) // 4, 4 * self.capacity
        for at in range(0, len(tokens), width):
            piece = (doc_id, at // 4, tokens[at : at + width], total)
            if len(piece[2]) == width:
                self._write([piece])
            else:
                self.pool.append(piece)
        if len(self.pool) >= POOL:
            self.pack()

    def pack(self) -> None:
        """Packs the pool.  What a window holds beyond its capacity is cut off and fills room in others."""
        pool, self.pool = self.pool, []
        sizes = np.array([len(p[2]) // 4 for p in pool], np.int64)
        windows = [[pool[i] for i in m] for m in balanced_windows(sizes, self.capacity, self.capacity // 16)]
        spare = []
        for window in windows:
            excess = sum(len(p[2]) for p in window) - 4 * self.capacity
            while excess > 0:
                doc_id, start, tokens, total = window.pop()
                left = max(len(tokens) - excess, 0)
                if left:
                    window.append((doc_id, start, tokens[:left], total))
                spare.append((doc_id, start + left // 4, tokens[left:], total))
                excess -= len(tokens) - left
        for window in windows:
            room = 4 * self.capacity - sum(len(p[2]) for p in window)
            while room and spare:
                doc_id, start, tokens, total = spare.pop()
                window.append((doc_id, start, tokens[:room], total))
                if len(tokens) > room:
                    spare.append((doc_id, start + room // 4, tokens[room:], total))
                room -= min(room, len(tokens))
            self._write(window)
        while spare:
            self._write([spare.pop()])

    def _write(self, window: list[tuple]) -> None:
        offset = 0
        for doc_id, start, tokens, total in window:
            self.rows.append((doc_id, start, len(tokens) // 4, tokens, total, self.next_id, offset))
            offset += len(tokens) // 4
        self.next_id += 1

    def taken(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = list(zip(*rows)) or [[]] * len(_PIECES)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PIECES.values())], list(_PIECES))


_PIECES = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "tokens": pa.binary(),
    "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(),
}


def pack(docs: DataFrame, capacity: int = 2048, end_id: int = 1, tokenizer: str | None = None,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents, packed into sequences of at most `capacity` tokens.

    Columns: doc_id, start (its document's tokens before the piece), length, tokens (little-endian 32-bit ids),
    doc_tokens, sequence_id, offset in the sequence.  A document is its text's ids, then `end_id`; null texts count as
    empty and still have that id.  Documents are cut where they fill a sequence, and where a piece tops up another one.
    Each task packs the rows it reads in pools of bounded size, so nothing is shuffled and a rerun task gives the same
    sequences.  Null and repeated ids are packed like others; other columns are ignored.
    """
    content = shared_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(content.value)
        made = _Sequences(capacity, TaskContext.get().partitionId())
        for batch in batches:
            for doc_id, tokens in zip(batch.column(0).to_pylist(), encoder.encode(text.as_py() for text in batch.column(1))):
                made.add(doc_id, tokens + end)
                if len(made.rows) >= POOL:
                    yield made.taken()
        made.pack()
        yield made.taken()

    schema = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, schema)
