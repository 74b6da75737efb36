"""Packing by minimum bin slack: each sequence takes the set of pieces that fills it best.

Documents become fixed-length training sequences.  What a document has beyond
whole sequences waits in a pool; a sequence is then filled from the pool with
the multiset of remaining lengths whose sum comes closest to its capacity.
One big integer holds, as bits, all sums that the lengths tried so far can
reach, so a handful of shifts finds the fullest choice.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from stallwatch.llm.tasks import record_batches
from stallwatch.llm.token_ids import document_ids


def fullest_choice(lengths: list[int], counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """The (length, count) picks whose sum is closest to ``room`` without passing it.

    ``lengths`` are the distinct lengths in ascending order and ``counts`` says
    how many pieces have each.  Longer pieces are preferred among equal sums.
    """
    reached, tried = [1], []
    for length in reversed(lengths[:bisect_left(lengths, room + 1)]):
        sums, left, step = reached[-1], min(counts[length], room // length), 1
        while left:
            take = min(step, left)
            sums |= sums << take * length
            left, step = left - take, step * 2
        reached.append(sums & ((1 << room + 1) - 1))
        tried.append(length)
        if reached[-1] >> room:
            break
    total = reached[-1].bit_length() - 1
    picks = []
    for length, before in zip(reversed(tried), reversed(reached[:-1])):
        count = 0
        while not before >> total & 1:
            total, count = total - length, count + 1
        if count:
            picks.append((length, count))
    return picks


class PiecePool:
    """Pieces of documents that wait for a sequence, by length."""

    def __init__(self) -> None:
        self.pieces: dict[int, list[tuple]] = {}
        self.counts: dict[int, int] = {}
        self.lengths: list[int] = []
        self.tokens = 0

    def put(self, piece: tuple) -> None:
        length = len(piece[2])
        if not self.counts.get(length):
            insort(self.lengths, length)
            self.pieces[length] = []
        self.pieces[length].append(piece)
        self.counts[length] = self.counts.get(length, 0) + 1
        self.tokens += length

    def take(self, length: int) -> tuple:
        self.counts[length] -= 1
        self.tokens -= length
        piece = self.pieces[length].pop()
        if not self.counts[length]:
            del self.counts[length], self.pieces[length], self.lengths[bisect_left(self.lengths, length)]
        return piece

    def next_sequence(self, capacity: int) -> list[tuple]:
        """Take the pieces of one sequence; while pieces remain, cut one to close a gap."""
        chosen = [self.take(length) for length, count in fullest_choice(self.lengths, self.counts, capacity)
                  for _ in range(count)]
        gap = capacity - sum(len(p[2]) for p in chosen)
        if gap and self.lengths:
            key, start, ids, total = self.take(self.lengths[-1])
            chosen.append((key, start, ids[:gap], total))
            self.put((key, start + gap, ids[gap:], total))
        return chosen


def packed_sequences(documents: Iterator[tuple], capacity: int, pool_tokens: int) -> Iterator[list[tuple]]:
    """Sequences of ``(key, start, ids, document length)`` pieces; only the last one may have a gap."""
    pool = PiecePool()
    for key, ids in documents:
        whole = len(ids) - len(ids) % capacity
        for start in range(0, whole, capacity):
            yield [(key, start, ids[start:start + capacity], len(ids))]
        if whole < len(ids):
            pool.put((key, whole, ids[whole:].copy(), len(ids)))
        if pool.tokens > pool_tokens:
            while pool.tokens > pool_tokens // 2:
                yield pool.next_sequence(capacity)
    while pool.tokens:
        yield pool.next_sequence(capacity)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
                   pool_tokens: int = 1 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of ``capacity`` tokens; one row per piece of a document.

    Columns: ``doc_id`` (the key), ``start`` (the document's ids before this
    piece), ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place in its sequence).

    Every id, the closing ``end_id`` included, lies in exactly one piece.  A
    null or empty text has only the end mark.  Each task packs the documents it
    reads, without a shuffle, and at most its last sequence has a gap, which
    readers pad.  Repeated rows are packed as often as they occur; a null key
    stays null; an empty table gives no rows; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"spec": Path(tokenizer).read_text(encoding="utf-8")})
    key = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("doc_id", first.schema.field(0).type), ("start", pa.int64()), ("ids", pa.binary()),
                            ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

        def every() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        def rows() -> Iterator[tuple]:
            sequence = TaskContext.get().partitionId() << 36
            for pieces in packed_sequences(document_ids(every(), shared.value, end_id), capacity, pool_tokens):
                offset = 0
                for doc, start, ids, total in pieces:
                    yield doc, start, ids.tobytes(), total, sequence, offset
                    offset += len(ids)
                sequence += 1

        yield from record_batches(rows(), schema)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        pack, f"doc_id {key}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces of :func:`pack_documents` with length and checksum instead of their ids."""
    return pieces.select("doc_id", "start", F.expr("length(ids) div 4").cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
