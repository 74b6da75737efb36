"""Exact top-k search: query tiles times vector shards, with a tree merge of the partial lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stallwatch.llm.vectors import as_matrix, best_of_block, merge_top, usable_vectors


def exact_top_k(queries: DataFrame, base: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
                levels: int | None = None, tile_rows: int = 2048, shard_rows: int = 16384,
                least_shards: int = 32) -> DataFrame:
    """Each query's ``k`` rows of ``base`` with the largest inner product, in double precision.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller ``vec_id``, and a query's own id is no candidate.  A query
    with fewer candidates than ``k`` gets them all.  With ``levels``, components
    are first rounded down to multiples of 1 / ``levels`` and scores are whole
    numbers in units of 1 / ``levels`` squared.

    Queries are dealt into tiles and ``base`` into shards.  Each pair of a tile
    and a shard is one matrix product in one task, which sends on only its best
    ``k`` per query.  A task's memory is bounded by the tile and shard sizes.
    Vectors are compared with those of equal length;
    :func:`~stallwatch.llm.vectors.usable_vectors` says which take part.
    """
    tiles = max(1, -(-queries.count() // tile_rows))
    shards = max(least_shards, -(-base.count() // shard_rows))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = (usable_vectors(queries, id_col, vector_col)
             .select("id", "vector", F.size("vector").alias("width"), deal(tiles).alias("tile"), every(shards).alias("shard")))
    held = (usable_vectors(base, id_col, vector_col)
            .select("id", "vector", F.size("vector").alias("width"), deal(shards).alias("shard"), every(tiles).alias("tile")))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()), ("list", pa.int32())])

    def best(key: tuple, tile: pa.Table, shard: pa.Table) -> pa.Table:
        if not tile.num_rows or not shard.num_rows:
            return schema.empty_table()
        shard = shard.sort_by("id")
        ids, own = shard["id"].to_numpy(), tile["id"].to_numpy()
        rows, columns = as_matrix(tile["vector"]), as_matrix(shard["vector"])
        if levels:
            rows, columns = np.floor(rows * levels), np.floor(columns * levels)
        found = []
        for start in range(0, len(own), 256):
            scores = rows[start:start + 256] @ columns.T
            scores[own[start:start + 256, None] == ids] = -np.inf
            row, column = best_of_block(scores, k)
            found.append((own[start + row], ids[column], scores[row, column]))
        found = [np.concatenate(x) for x in zip(*found)]
        return pa.table([*found, np.full(len(found[0]), key[1].as_py(), dtype=np.int32)], schema=schema)

    cells = ["tile", "shard", "width"]
    lists = asked.groupBy(*cells).cogroup(held.groupBy(*cells)).applyInArrow(
        best, "query_id bigint, vec_id bigint, score double, list int")
    return merge_top(lists, k, shards)
