"""Manifest proofs against a plain tree, secrets in made-up texts, and whitening against numpy."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from stallwatch.llm.manifest import folded_root, merkle_manifest, proof_digest, record_digest
from stallwatch.llm.secret_scan import find_secrets, guess_cost, secret_spans
from stallwatch.llm.whitening import leading_components, whiten_vectors


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """Root and each leaf's siblings in a plain tree of sixteens."""
    held, proofs = [[i] for i in range(len(leaves))], [""] * len(leaves)
    while len(leaves) > 1:
        runs = [range(i, min(i + 16, len(leaves))) for i in range(0, len(leaves), 16)]
        for run in runs:
            for i in run:
                for leaf in held[i]:
                    proofs[leaf] += "".join(leaves[j] for j in run if j != i)
        held = [[leaf for i in run for leaf in held[i]] for run in runs]
        leaves = [digest("".join(leaves[i] for i in run)) for run in runs]
    return leaves[0], proofs


def test_manifest_equals_a_plain_tree(spark):
    # Made-up rows: groups of 1, 2, 17, 256 and 4,100 rows, a null group, null values, and a column named like a result.
    sizes = {"ä": 1, "b": 2, "B": 17, "c": 256, "long": 4100, None: 3}
    rows = [(i * 7 % 5003, source, None if i % 5 == 0 else f"Text {i}é", 1)
            for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string, root int").repartition(5)
    leaves = df.select("doc_id", "source", record_digest([F.col("doc_id"), F.col("text")]).alias("leaf"), "text")
    got = merkle_manifest(leaves, carry=("text",)).select(
        "*", proof_digest(F.col("before"), F.col("after")).alias("proof"),
        folded_root(F.col("leaf"), F.col("before"), F.col("after")).alias("folded"),
        folded_root(F.lit(digest("other")), F.col("before"), F.col("after")).alias("changed")).collect()

    known = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    want, subroots = {}, []
    for source in sorted(sizes, key=lambda s: (s or "").encode()):
        members = sorted(((r[0], r[2]) for r in rows if r[1] == source), key=lambda m: m[0])
        own = [digest(known(i) + known(t)) for i, t in members]
        subroot, proofs = tree(own)
        subroots.append(subroot)
        want |= {i: (leaf, subroot, proof, len(subroots) - 1) for (i, _), leaf, proof in zip(members, own, proofs)}
    root, above = tree(subroots)
    assert len(got) == len(rows) == len(want)
    for r in got:
        leaf, subroot, proof, place = want[r.doc_id]
        assert (r.leaf, r.subroot, r.root, r.folded) == (leaf, subroot, root, root) and r.changed != root
        assert r.proof == digest(proof + above[place])


@pytest.mark.parametrize("rows", [[], [(1, "a", "x")], [(1, "a", "x"), (1, "a", "x"), (None, None, None)]])
def test_small_manifests(spark, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    got = merkle_manifest(df.withColumn("leaf", record_digest([F.col("text")])))
    got = got.withColumn("folded", folded_root(F.col("leaf"), F.col("before"), F.col("after"))).collect()
    assert len(got) == len(rows) and all(r.folded == r.root for r in got)


def test_known_formats_and_guarded_values(spark):
    # All credentials here are made up for the test.
    key = "AKIA" + "Q7" * 9
    texts = [
        f'é token = "{"0a1b" * 10}" and {key}', "Password: short secret=abc api-key=", "PASSWD:'changeme'",
        "the password is hunter and the secret was out", 'pwd => "x9$Kq!vB2#mZ"', "deadbeef" * 2, None, "", "a " * 50_000 + key,
    ]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(0, texts[0], 0), (None, key, 0)]
    words = [(100 + i, "password changeme hunter secret and the") for i in range(3)]
    docs = spark.createDataFrame([*rows, *((i, t, 0) for i, t in words)], "doc_id bigint, text string, secrets int")
    got = [(r.doc_id, [(s.kind, docs_text(texts, r.doc_id, key)[s.start:s.end]) for s in r.secrets])
           for r in find_secrets(docs.repartition(3)).collect() if r.doc_id is None or r.doc_id < 100]
    first = [("assign", f'token = "{"0a1b" * 10}'), ("hex", "0a1b" * 10), ("access", key)]
    want = {0: first, 1: [], 2: [("assign", "PASSWD:'changeme")], 3: [], 4: [("value", "x9$Kq!vB2#mZ")], 5: [],
            6: [], 7: [], 8: [("access", key)], None: [("access", key)]}
    assert len(got) == len(rows)
    for i, found in got:
        assert found == want[i]


def docs_text(texts: list, i: int | None, other: str) -> str:
    return other if i is None else texts[i] or ""


def test_runs_of_a_least_length_equal_long_runs_of_any_length():
    r = np.random.default_rng(3)
    for _ in range(300):
        text = "".join(r.choice(list("AKIA0f a"), 120))
        every = sorted([(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
                       + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])
        assert secret_spans(text, {}) == every


def test_guess_cost_knows_patterns():
    words = {"correct": 300, "horse": 900, "password": 50}
    assert guess_cost("password", words) < guess_cost("P@ssword", words) < 4
    assert guess_cost("correcthorse", words) < 6
    assert guess_cost("2024-05-17", words) < 5.5 and guess_cost("qwertyuiop", words) < 4
    assert guess_cost("aaaaaaaaaaaa", words) < 3 and guess_cost("x7" * 2000, words) < 7
    assert guess_cost("kV9#tq2LxZ0w", words) > 14


def test_long_walks_on_the_keyboard_cost_their_turns_too():
    # A made-up walk that turns at random.
    r = np.random.default_rng(4)
    row, at, walk = "qwertyuiop", 4, ""
    for _ in range(80):
        at = min(max(at + r.choice([-1, 1]), 0), 9) if 0 < at < 9 else abs(at - 1)
        walk += row[at]
    costs = [guess_cost(walk[:n], {}) for n in range(40, 81)]
    assert costs == sorted(costs)


def test_eigenvectors_within_clusters():
    r = np.random.default_rng(1)
    q = np.linalg.qr(r.normal(size=(60, 60)))[0]
    for spectrum in ([5, 5, 5 - 1e-9, 3, *[0.0] * 56], [4, 3, 2, 1, *[0.5] * 56], [1e-30] * 60, np.arange(60)):
        a = q @ np.diag(np.array(spectrum, dtype=float)) @ q.T
        values, vectors = leading_components((a + a.T) / 2, 4)
        top = np.sort(spectrum)[::-1][:4]
        assert np.allclose(values, top, atol=1e-13 * top[0])
        assert np.abs(a @ vectors - vectors * values).max() < 1e-12 * top[0]
        assert np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-13


def test_whitening_of_distinct_vectors(spark):
    r = np.random.default_rng(2)
    x = (r.normal(size=(400, 6)) * [9, 5, 3, 2, 1, 1]).astype(np.float32)
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [])]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(i, v, 0) for i, v in odd] + [(5, x[5].tolist(), 0)] * 200
    got = whiten_vectors(spark.createDataFrame([*rows, (None, x[0].tolist(), 0)], "vec_id bigint, embedding array<float>, n int")
                         .repartition(4)).collect()
    steps = np.floor(x.astype(float) * 256)
    centred = steps - steps.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(got) == 4 * (400 + 200 + 1)
    by_place = {(g.vec_id, g.component): g for g in got}
    for c in range(4):
        want = centred @ vectors[:, -1 - c] / np.sqrt(values[-1 - c])
        own = np.array([by_place[i, c + 1].whitened for i in range(400)])
        assert min(np.abs(own - want).max(), np.abs(own + want).max()) < 1e-9
        assert abs(by_place[0, c + 1].explained - values[-1 - c] / values.sum()) < 1e-12
    exact = ((400 * steps - steps.sum(axis=0)) ** 2).sum(axis=1).astype(int)
    assert all(g.n == 400 and g.identity_error < 1e-9 for g in got)
    assert all(by_place[i, 1].deviation == exact[i] for i in range(400))


def test_whitening_without_variance(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whiten_vectors(spark.createDataFrame([], schema)).count() == 0
    assert whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 4.0])], schema)).collect()
    assert sorted((r.vec_id, r.component) for r in line) == [(1, 1), (2, 1)] and abs(line[0].whitened) == pytest.approx(1)
