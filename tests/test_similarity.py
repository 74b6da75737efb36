"""Groups of similar sets against a comparison of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stallwatch.operators.similarity import similar_groups, word_shingles


def test_groups_equal_those_of_all_pairs(spark):
    r = random.Random(11)
    sets: list[set[int]] = [set(), {1}, {1}, {1, 2}]
    for _ in range(6):
        base = r.sample(range(10_000), r.randrange(8, 60))
        for _ in range(r.randrange(1, 45)):
            own = set(base) - set(r.sample(base, r.randrange(len(base) // 3 + 1)))
            sets.append(own | {r.randrange(10_000) for _ in range(r.randrange(len(base) // 5 + 1))})
    df = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "id bigint, shingles array<bigint>")
    label = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 75 * len(x | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if v == high else v for v in label]
    want = {i: c for i, c in enumerate(label) if label.count(c) > 1}
    assert {g.id: g.component for g in similar_groups(df).collect()} == want


def test_shingles_of_short_texts(spark):
    df = spark.createDataFrame([(0, []), (1, ["a"]), (5, list("abcde")), (7, list("abcdefg")), (9, ["a"] * 9)], "n int, words array<string>")
    got = {r.n: r.size for r in df.select("n", F.size(word_shingles(F.col("words"))).alias("size")).collect()}
    assert got == {0: 0, 1: 1, 5: 1, 7: 3, 9: 1}
