"""Packing whole documents by best fit decreasing, written as rows of token-id matrices.

Documents are kept whole where they fit.  Pieces are placed longest first,
each into the fullest sequence that still has room for it; a segment tree over
free space finds that sequence in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from stallwatch.llm.tasks import record_batches
from stallwatch.llm.token_ids import document_ids


class FreeSpace:
    """Open sequences by free space, in a segment tree that counts them."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, space: int, change: int) -> None:
        node = space + self.leaves
        while node:
            self.open[node] += change
            node //= 2

    def put(self, space: int, sequence: int) -> None:
        self.at[space].append(sequence)
        self._count(space, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the sequence with the least free space of at least ``length``: (space, sequence)."""
        node = length + self.leaves
        if not self.open[node]:
            # Go up until a subtree to the right holds an open sequence, then down to its first leaf.
            while node > 1 and (node % 2 or not self.open[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._count(space, -1)
        return space, self.at[space].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of indices into ``lengths``; of equal lengths the earlier index is placed first."""
    space, bins = FreeSpace(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        free, b = space.take_tightest(lengths[i]) or (capacity, len(bins))
        if b == len(bins):
            bins.append([])
        bins[b].append(i)
        if free > lengths[i]:
            space.put(free - lengths[i], b)
    return bins


def fitted_sequences(documents: Iterator[tuple], capacity: int, pool_tokens: int) -> Iterator[list[tuple]]:
    """Sequences of ``(key, start, ids)`` pieces.  Only documents longer than ``capacity`` are split."""
    pool: list[tuple] = []
    held = 0
    for key, ids in documents:
        whole = len(ids) - len(ids) % capacity
        for start in range(0, whole, capacity):
            yield [(key, start, ids[start:start + capacity])]
        if whole < len(ids):
            pool.append((key, whole, ids[whole:].copy()))
            held += len(ids) - whole
        if held > pool_tokens:
            yield from ([pool[i] for i in b] for b in best_fit_decreasing([len(p[2]) for p in pool], capacity))
            pool, held = [], 0
    yield from ([pool[i] for i in b] for b in best_fit_decreasing([len(p[2]) for p in pool], capacity))


def pack_matrix_rows(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 50256,
                     pool_tokens: int = 1 << 22, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into rows of a token-id matrix with ``capacity`` columns.

    One row per sequence:

    - ``sequence_id``;
    - ``token_ids``: ``capacity`` little-endian unsigned 32-bit ids, padded with ``end_id``;
    - ``position_ids``: as many unsigned 32-bit positions, which restart at 0 with each segment and in the padding;
    - ``cu_seqlens``: cumulative segment lengths from 0 to the number of ids before the padding;
    - ``doc_ids`` and ``doc_starts``: each segment's document, and that document's ids before it.

    Each document ends with ``end_id``; a null or empty text has only that id.
    Documents that fit a sequence stay whole; longer ones are cut without loss,
    and ``doc_starts`` puts their parts in order again.  Each task packs what it
    reads, without a shuffle.  Repeated rows are packed as often as they occur;
    an empty table gives no rows; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"spec": Path(tokenizer).read_text(encoding="utf-8")})
    key = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("sequence_id", pa.int64()), ("token_ids", pa.binary()), ("position_ids", pa.binary()),
                            ("cu_seqlens", pa.list_(pa.int32())), ("doc_ids", pa.list_(first.schema.field(0).type)),
                            ("doc_starts", pa.list_(pa.int64()))])
        ramp = np.arange(capacity, dtype="<u4")

        def every() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        def rows() -> Iterator[tuple]:
            sequence = TaskContext.get().partitionId() << 36
            for pieces in fitted_sequences(document_ids(every(), shared.value, end_id), capacity, pool_tokens):
                lengths = [len(ids) for _, _, ids in pieces]
                padding = capacity - sum(lengths)
                ids = np.concatenate([*(p[2] for p in pieces), np.full(padding, end_id, dtype="<u4")])
                positions = np.concatenate([ramp[:n] for n in (*lengths, padding)])
                yield (sequence, ids.tobytes(), positions.tobytes(), [0, *np.cumsum(lengths).tolist()],
                       [p[0] for p in pieces], [p[1] for p in pieces])
                sequence += 1

        yield from record_batches(rows(), schema, max_rows=512)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        pack, f"sequence_id bigint, token_ids binary, position_ids binary, cu_seqlens array<int>, "
              f"doc_ids array<{key}>, doc_starts array<bigint>")
