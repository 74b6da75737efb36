"""Vector search against brute force, and the laws of sharding."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stallwatch.llm.exact_search import exact_top_k
from stallwatch.llm.multi_index import cells_by_distance, nearest_by_multi_index
from stallwatch.llm.sharding import shard_documents, storage_tree

SCHEMA = "vec_id bigint, embedding array<float>, id int, score int"


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    x = np.random.default_rng(5).normal(size=(600, 8)).astype(np.float32)
    x[100:140] = x[100]  # ties
    return x


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, []), (None, [1.0] * 8)]
    rows = [(i, v.tolist(), 0, 0) for i, v in enumerate(vectors)] + [(i, v, 0, 0) for i, v in odd]
    return spark.createDataFrame([*rows, *rows[:5]], SCHEMA).repartition(4)


def brute_force(x: np.ndarray, step: int, k: int) -> dict:
    found = {}
    for q in range(0, len(x), step):
        scores = x @ x[q]
        scores[q] = -np.inf
        found[q] = np.argsort(-scores, kind="stable")[:k].tolist()
    return found


def lists(df) -> dict:
    found: dict[int, list] = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.vec_id)
    return found


def test_exact_search_with_ties_and_odd_rows(table, vectors):
    got = exact_top_k(table.filter("vec_id % 50 = 0"), table, 5, levels=256, tile_rows=4, shard_rows=50, least_shards=3)
    want = brute_force(np.floor(vectors.astype(np.float64) * 256), 50, 5)
    assert lists(got) == want


def test_fewer_candidates_than_asked_for(table):
    few = table.filter("vec_id < 3")
    assert {q: len(v) for q, v in lists(exact_top_k(few, few, 5)).items()} == {0: 2, 1: 2, 2: 2}
    assert exact_top_k(few.filter(F.lit(False)), few, 5).count() == 0
    assert nearest_by_multi_index(few, few.filter(F.lit(False)), 5).count() == 0


def test_multi_index_recall(table, vectors):
    got = lists(nearest_by_multi_index(table.filter("vec_id % 20 = 0"), table, 10, visited_share=0.6, least_visited=50,
                                       codebook=8, shelf_rows=40, least_shelves=3))
    want = brute_force(vectors.astype(np.float64), 20, 10)
    assert got.keys() == want.keys()
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) >= 0.9


def test_zero_vectors_are_neither_queries_nor_neighbours(spark):
    rows = [(0, [1.0, 1.0]), (1, [-1.0, -1.0]), (2, [-2.0, -1.0]), (3, [0.0, 0.0]), (4, [0.0, -0.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert lists(nearest_by_multi_index(table.filter("vec_id in (0, 3)"), table, 2)) == {0: [1, 2]}
    zeros = table.filter("vec_id > 2")
    assert nearest_by_multi_index(zeros, table, 2).count() == nearest_by_multi_index(table, zeros, 2).count() == 0


def test_cells_come_in_order_of_distance():
    first, second = np.random.default_rng(1).random((2, 9))
    sums = [first[i] + second[j] for i, j in cells_by_distance(first, second)]
    assert len(sums) == 81 and np.allclose(sums, np.sort((first[:, None] + second).ravel()))


def test_new_shard_takes_rows_only_into_itself(spark):
    # Made-up rows with repeated and null keys, null texts, and a column named like a result.
    rows = [(i % 3000, f"text {i % 7}", 0) for i in range(4000)] + [(None, None, 0)] * 5
    df = spark.createDataFrame(rows, "doc_id bigint, text string, shard int").repartition(5)
    got = shard_documents(df, storage_tree(40), storage_tree(41)).collect()
    assert len(got) == len(rows)
    assert all(r.grown_shard in (r.shard, 40) for r in got) and any(r.grown_shard == 40 for r in got)
    for shard in range(40):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and 40 < len(slots) < 180
    assert {r.size for r in got if r.doc_id is None} == {16}
