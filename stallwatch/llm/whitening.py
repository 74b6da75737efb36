"""Whitening of embeddings: project on the leading components and scale each to unit variance.

Spark sums the covariance over all vectors, centred before multiplying.  What
is left is a square matrix as wide as a vector.  Householder reflections make
it tridiagonal, bisection on Sturm counts finds its leading eigenvalues, and
inverse iteration their vectors, which are kept orthogonal within clusters of
close eigenvalues.  The projection is broadcast and applied to every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stallwatch.llm.tasks import record_batches
from stallwatch.operators.common import materialize

EPSILON = float(np.finfo(np.float64).eps)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a symmetric matrix after Householder reflections, and their unit vectors."""
    a = np.array(matrix, dtype=np.float64)
    size, reflections = len(a), []
    for k in range(size - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        rest = a[k + 1:, k + 1:]
        w = rest @ v
        w = 2 * (w - (v @ w) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are smaller than each value, by its Sturm sequence."""
    least = EPSILON * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0), np.finfo(float).tiny / EPSILON)
    pivot = diagonal[0] - at
    below = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], beside):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - at - e * e / pivot
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, most: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, falling, each bisected to working precision."""
    size, most = len(diagonal), min(most, len(diagonal))
    reach = np.abs(np.append(beside, 0.0)) + np.abs(np.append(0.0, beside))
    low, high = np.full(most, (diagonal - reach).min()), np.full(most, (diagonal + reach).max())
    wanted = size - 1 - np.arange(most)  # as many eigenvalues are smaller
    for _ in range(120):
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            break
        above = count_below(diagonal, beside, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right for a tridiagonal T by elimination with row exchanges."""
    size = len(diagonal)
    least = EPSILON * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0), 1e-300)
    x, first = right.tolist(), (diagonal - shift).tolist()
    second, third = [*beside.tolist(), 0.0], [0.0] * size
    for i in range(size - 1):
        below, own, after = float(beside[i]), first[i + 1], second[i + 1]
        if abs(below) > abs(first[i]):
            factor = first[i] / below
            first[i], second[i], third[i], rest = below, own, after, (second[i], third[i])
            first[i + 1], second[i + 1] = rest[0] - factor * own, rest[1] - factor * after
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            factor = below / (first[i] if abs(first[i]) > least else least)
            first[i + 1] = own - factor * second[i]
            x[i + 1] -= factor * x[i]
    for i in range(size - 1, -1, -1):
        known = (second[i] * x[i + 1] if i + 1 < size else 0.0) + (third[i] * x[i + 2] if i + 2 < size else 0.0)
        x[i] = (x[i] - known) / (first[i] if abs(first[i]) > least else least)
    return np.array(x)


def leading_components(matrix: np.ndarray, most: int, rounds: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    scale = np.abs(matrix).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, beside, reflections = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, beside, most)
    random, found = np.random.default_rng(0), []
    for i, value in enumerate(values):
        # Vectors of close eigenvalues aren't orthogonal by themselves.
        cluster = [found[j] for j in range(i) if values[j] - value < 1e-3 * np.abs(values).max()]
        x = random.normal(size=len(diagonal))
        for _ in range(rounds):
            x = solve_shifted(diagonal, beside, value, x / np.linalg.norm(x))
            x /= np.abs(x).max()
            for _ in range(2):
                for other in cluster:
                    x -= (other @ x) * other
        found.append(x / np.linalg.norm(x))
    vectors = np.array(found).T
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    return values * scale, vectors


@dataclass
class Whitening:
    """How to whiten a vector: ``(vector - total / n) @ directions``, and each component's share of the variance."""

    n: int
    total: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.total / self.n) @ self.directions


def summed_rows(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of matrices that ``part`` makes from a block of them.

    Each task adds up its own blocks.  The tasks' matrices are added row by row,
    64 groups of tasks at a time, so only one matrix reaches Spark's driver.
    """
    number = pa.int64() if kind == "bigint" else pa.float64()

    def task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                block = batch.column(0).slice(start, 4096)
                if len(block):
                    own = part(block.flatten().to_numpy(zero_copy_only=False).reshape(len(block), width))
                    total = own if total is None else total + own
        if total is not None:
            lists = pa.array(list(total), pa.list_(number))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)),
                 pa.array(np.full(len(total), TaskContext.get().partitionId() % 64, dtype=np.int32)), lists],
                names=["row", "share", "sums"])

    def merged(table: pa.Table) -> pa.Table:
        lists = table.column("sums").combine_chunks()
        total = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).sum(axis=0)
        return table.slice(0, 1).set_column(2, "sums", pa.array([total], pa.list_(number)))

    schema = f"row int, share int, sums array<{kind}>"
    sums = vectors.select("x").mapInArrow(task_sums, schema)
    sums = sums.groupBy("row", "share").applyInArrow(merged, schema)
    sums = sums.withColumn("share", F.lit(0)).groupBy("row").applyInArrow(merged, schema)
    return np.array([r["sums"] for r in sorted(sums.collect(), key=lambda r: r["row"])])


def level_vectors(vectors: DataFrame, id_col: str, vector_col: str, levels: int) -> DataFrame:
    """``(id, x)``: each usable vector with its components as integers, ``floor(levels * component)``."""
    finite = F.forall(F.col(vector_col), lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return vectors.filter((F.size(vector_col) > 0) & finite).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda c: F.floor(c.cast("double") * levels)).alias("x"))


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Fit on the vectors ``x`` of a stored table; None if it is empty."""
    first = distinct.select(F.size("x")).first()
    if first is None:
        return None
    width = first[0]
    count_and_total = summed_rows(distinct, width, lambda x: np.concatenate([[len(x)], x.sum(axis=0)])[None], "bigint")[0]
    n, total = int(count_and_total[0]), count_and_total[1:]

    def centred_products(x: np.ndarray) -> np.ndarray:
        centred = x - total / n
        return centred.T @ centred

    covariance = summed_rows(distinct, width, centred_products, "double") / n
    values, vectors = leading_components((covariance + covariance.T) / 2, components)
    real = values > width * EPSILON * np.trace(covariance)
    values, vectors = values[real], vectors[:, real]
    return Whitening(n, total, vectors / np.sqrt(values), values / max(np.trace(covariance), np.finfo(float).tiny))


def exact_deviations(vectors: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """Sums of ``(n * x - total)**2`` over the components; None beyond 64 bits."""
    differences = n * vectors - total
    if np.abs(vectors).max(initial=0) * float(n) < 2 ** 62 and np.abs(differences).max(initial=0) < 2 ** 31 / np.sqrt(vectors.shape[1]):
        return (differences * differences).sum(axis=1).tolist()
    exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, total)) for row in vectors]
    return [d if d < 2 ** 63 else None for d in exact]


def whiten_vectors(vectors: DataFrame, components: int = 4, levels: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """Every vector on the leading components of all of them, each scaled to unit variance.

    Vectors are taken in whole steps of ``1 / levels``.  Mean and covariance are
    those of the distinct vectors, so copies don't shift them.  One row per
    input row and component, components numbered from 1 by falling variance:

    - ``vec_id``, ``component``, ``whitened``;
    - ``n``: distinct vectors; ``deviation``: the exact squared distance from their mean, times n squared
      (null beyond 64 bits);
    - ``explained``: the component's share of the variance;
    - ``identity_error``: how far the covariance of the distinct whitened vectors is from the identity at most.

    Rows are left out if their vector is null, empty, or has a null or
    non-finite component.  Components without variance are left out too, so
    equal vectors and an empty table give no rows.  Repeated rows are repeated
    in the result, a null id stays null, and other columns are not read.
    Vectors must be equally long.
    """
    stepped = level_vectors(vectors, id_col, vector_col, levels)
    distinct = materialize(stepped.select("x").distinct())
    fitted = fit_whitening(distinct, components)
    key = stepped.schema["id"].dataType.simpleString()
    schema = (f"vec_id {key}, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    if fitted is None or not len(fitted.explained):
        return vectors.sparkSession.createDataFrame([], schema)
    width = len(fitted.total)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = fitted(x)
        return white.T @ white

    error = np.abs(summed_rows(distinct, width, whitened_products, "double") / fitted.n - np.eye(len(fitted.explained))).max()
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            out = pa.schema([("vec_id", batch.schema.field(0).type), ("component", pa.int32()), ("n", pa.int64()),
                             ("deviation", pa.int64()), ("whitened", pa.float64()), ("explained", pa.float64()),
                             ("identity_error", pa.float64())])

            def rows() -> Iterator[tuple]:
                for start in range(0, batch.num_rows, 4096):
                    part = batch.slice(start, 4096)
                    x = as_integers(part.column(1))
                    for i, deviation, white in zip(part.column(0).to_pylist(), exact_deviations(x, model.n, model.total),
                                                   model(x).tolist()):
                        for c, value in enumerate(white):
                            yield i, c + 1, model.n, deviation, value, float(model.explained[c]), float(error)

            yield from record_batches(rows(), out)

    return stepped.mapInArrow(project, schema)


def as_integers(vectors: pa.Array) -> np.ndarray:
    """A list column whose lists are equally long, as a matrix of 64-bit integers."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
