"""Helpers for functions that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa


def worker_cached(shared: dict, name: str, build: Callable):
    """The object that ``build(shared)`` makes, built once per Python worker.

    ``shared`` is the value of a broadcast variable.  Spark keeps it in the
    worker between tasks, so tables derived from it need not be built again
    for every task.
    """
    if name not in shared:
        shared[name] = build(shared)
    return shared[name]


def record_batches(rows: Iterator[tuple], schema: pa.Schema, max_rows: int = 2048,
                   max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Pack row tuples into record batches that stay small in rows and in bytes."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(getattr(v, "nbytes", 0) or len(v) for v in row if hasattr(v, "__len__"))
        if len(held) >= max_rows or size >= max_bytes:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)


def column_rows(batches: Iterator[pa.RecordBatch], slice_rows: int = 512) -> Iterator[tuple]:
    """The rows of record batches as tuples, converted to Python a slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, slice_rows):
            part = batch.slice(start, slice_rows)
            yield from zip(*(c.to_pylist() for c in part.columns))
