"""Shared parts of vector search: usable vectors, blocks of scores, and merging of partial lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stallwatch.operators.common import top_n_within


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of the rows that can take part in a search, one per id.

    Left out are null ids, null and empty vectors, and vectors with a null or
    non-finite component.  An id that occurs more than once counts once, with
    the smallest of its vectors; copies meet only after each task has reduced
    its own, so a much repeated id burdens no task.
    """
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return (df.filter(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite)
            .groupBy(F.col(id_col).alias("id")).agg(F.min(vector_col).alias("vector")))


def as_matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column whose lists are equally long, as a matrix of doubles."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def best_of_block(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest scores; ties go to the smaller column.

    Scores of minus infinity are never chosen.  Only scores that reach a row's
    k-th highest are sorted.
    """
    rows, width = scores.shape
    least = np.partition(scores, width - k, axis=1)[:, width - k] if width > k else np.full(rows, -np.inf)
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def merge_top(lists: DataFrame, k: int, n_lists: int, fan_in: int = 64) -> DataFrame:
    """Merge partial top lists ``(query_id, vec_id, score, list)`` of each query as a tree.

    ``fan_in`` lists are merged at a time, so no task sees all lists of a query
    when there are many.  Returns ``query_id, rank, vec_id, score``.
    """
    order = [F.col("score").desc(), F.col("vec_id").asc()]
    while n_lists > fan_in:
        lists = top_n_within(lists.withColumn("list", F.expr(f"list div {fan_in}").cast("int")),
                             ["query_id", "list"], order, k, "rank").drop("rank")
        n_lists = -(-n_lists // fan_in)
    return top_n_within(lists, ["query_id"], order, k, "rank").select("query_id", "rank", "vec_id", "score")
