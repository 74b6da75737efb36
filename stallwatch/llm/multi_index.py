"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut into two halves, each half is quantised by a codebook of its
own, and the pair of nearest centroids is a vector's cell.  A query visits cells
in order of its summed distance to the two centroids, which a heap yields one at
a time, until they hold enough vectors; those are ranked by exact score.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stallwatch.llm.vectors import as_matrix, best_of_block, merge_top, usable_vectors


def train_codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``points`` by k-means, from evenly spread starting points."""
    centroids = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = np.argmin(distances(points, centroids), axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centroids))
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, less each point's own squared length."""
    return (centroids ** 2).sum(axis=1) - 2 * points @ centroids.T


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids in ascending order of summed distance, found lazily with a heap."""
    a, b = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    x, y = first.tolist(), second.tolist()
    heap = [(x[a[0]] + y[b[0]], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield a[i], b[j]
        if j + 1 < len(b):
            heapq.heappush(heap, (x[a[i]] + y[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (x[a[i + 1]] + y[b[0]], i + 1, 0))


@dataclass
class MultiIndex:
    """Two codebooks, and how many vectors each cell holds."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray | None = None

    def halves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.first.shape[1]
        return distances(points[:, :cut], self.first), distances(points[:, cut:], self.second)

    def cells(self, points: np.ndarray) -> np.ndarray:
        a, b = self.halves(points)
        return np.argmin(a, axis=1) * len(self.second) + np.argmin(b, axis=1)

    def visited(self, points: np.ndarray, candidates: int) -> Iterator[np.ndarray]:
        """For each point, which cells to visit so that they hold at least ``candidates`` vectors."""
        sizes, width = self.sizes.tolist(), len(self.second)
        for first, second in zip(*self.halves(points)):
            visited, held = np.zeros(len(sizes), dtype=bool), 0
            for i, j in cells_by_distance(first, second):
                cell = i * width + j
                visited[cell] = True
                held += sizes[cell]
                if held >= candidates:
                    break
            yield visited


def fit_multi_index(base: DataFrame, width: int, codebook: int = 64, sample_rows: int = 20_000) -> MultiIndex:
    """Codebooks from the ``sample_rows`` vectors whose ids hash lowest; cell sizes from all of ``base``."""
    sample = base.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    points = as_matrix(sample["vector"])
    index = MultiIndex(train_codebook(points[:, :width // 2], codebook), train_codebook(points[:, width // 2:], codebook))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(len(index.first) * len(index.second), dtype=np.int64)
        for batch in batches:
            sizes += np.bincount(index.cells(as_matrix(batch.column(0))), minlength=len(sizes))
        cell = np.nonzero(sizes)[0]
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(sizes[cell])], names=["cell", "n"])

    counted = base.select("vector").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    index.sizes = np.zeros(len(index.first) * len(index.second), dtype=np.int64)
    for row in counted.collect():  # at most one row per pair of centroids
        index.sizes[row.cell] = row.n
    return index


def nearest_by_multi_index(queries: DataFrame, base: DataFrame, k: int, id_col: str = "vec_id",
                           vector_col: str = "embedding", visited_share: float = 0.5, least_visited: int = 4096,
                           codebook: int = 64, sample_rows: int = 20_000, tile_rows: int = 2048,
                           shelf_rows: int = 16384, least_shelves: int = 32) -> DataFrame:
    """Each query's ``k`` nearest found rows of ``base`` by inner product, with exact scores.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller ``vec_id``, and a query's own id is no candidate.

    A query visits cells until they hold ``visited_share`` of all vectors and
    ``least_visited`` at least.  The share sets recall: vectors without clusters
    need about half for a recall of 0.95, clustered ones far less.  Cells lie
    side by side on shelves of ``shelf_rows`` vectors; a large cell goes over
    several.  A query is sent only to shelves with a cell that it visits.

    All vectors must have the length that most of them have; others take no
    part.  Neither do vectors whose components are all zero: they have no
    direction, so nothing is near them.
    :func:`~stallwatch.llm.vectors.usable_vectors` states the other rules.
    An empty ``base`` or no queries give no rows.
    """
    directed = F.exists(vector_col, lambda x: x != 0)
    held, asked = (usable_vectors(df.filter(directed), id_col, vector_col) for df in (base, queries))
    lengths = held.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, total = (lengths["width"], lengths["count"]) if lengths else (0, 0)
    held, asked = (df.filter(F.size("vector") == width) for df in (held, asked))
    if width < 2:
        return held.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    index = fit_multi_index(held, width, codebook, sample_rows)
    shelf = max(1, min(shelf_rows, -(-total // least_shelves)))
    before = np.cumsum(index.sizes) - index.sizes
    candidates = max(least_visited, int(visited_share * total))
    tiles = max(1, -(-queries.count() // tile_rows))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(as_matrix(batch.column(1)))
            spread = batch.column(2).to_numpy(zero_copy_only=False) % np.maximum(index.sizes[cells], 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(cells), pa.array((before[cells] + spread) // shelf)],
                names=["id", "vector", "cell", "shelf"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = before // shelf, (before + np.maximum(index.sizes, 1) - 1) // shelf
        for batch in batches:
            probes, shelves = [], []
            for visited in index.visited(as_matrix(batch.column(1)), candidates):
                cells = np.nonzero(visited & (index.sizes > 0))[0]
                edges = np.zeros(last[-1] + 2, dtype=np.int64)
                np.add.at(edges, first[cells], 1)
                np.add.at(edges, last[cells] + 1, -1)
                shelves.append(np.nonzero(np.cumsum(edges))[0].tolist())
                probes.append(np.packbits(visited).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(probes, pa.binary()), pa.array(shelves, pa.list_(pa.int64()))],
                names=["id", "vector", "probes", "shelves"])

    kind = held.schema["vector"].dataType.simpleString()
    spread = F.pmod(F.xxhash64("id"), F.lit(1 << 40))
    placed = (held.select("id", "vector", spread.alias("spread"))
              .mapInArrow(place, f"id bigint, vector {kind}, cell bigint, shelf bigint")
              .withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))))
    sent = (asked.repartition("id").mapInArrow(visit, f"id bigint, vector {kind}, probes binary, shelves array<bigint>")
            .select("id", "vector", "probes", F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int").alias("tile"),
                    F.explode("shelves").alias("shelf")))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()), ("list", pa.int32())])

    def best(key: tuple, tile: pa.Table, members: pa.Table) -> pa.Table:
        if not tile.num_rows or not members.num_rows:
            return schema.empty_table()
        members = members.sort_by("id")
        ids, own, cells = members["id"].to_numpy(), tile["id"].to_numpy(), members["cell"].to_numpy()
        rows, columns, probes = as_matrix(tile["vector"]), as_matrix(members["vector"]), tile["probes"].to_pylist()
        found = []
        for start in range(0, len(own), 256):
            visited = np.unpackbits(np.array([np.frombuffer(p, np.uint8) for p in probes[start:start + 256]]), axis=1)
            scores = rows[start:start + 256] @ columns.T
            scores[(visited[:, cells] == 0) | (own[start:start + 256, None] == ids)] = -np.inf
            row, column = best_of_block(scores, k)
            found.append((own[start + row], ids[column], scores[row, column]))
        found = [np.concatenate(x) for x in zip(*found)]
        return pa.table([*found, np.full(len(found[0]), key[1].as_py(), dtype=np.int32)], schema=schema)

    lists = sent.groupBy("tile", "shelf").cogroup(placed.groupBy("tile", "shelf")).applyInArrow(
        best, "query_id bigint, vec_id bigint, score double, list int")
    return merge_top(lists, k, -(-total // shelf))
