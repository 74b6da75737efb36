"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

Every row is a leaf of its group's tree, and the groups' roots are the leaves of
one more tree.  Digests are computed by time-forward processing.  A node's
label puts it after its children; a priority queue ordered by label holds the
digests on their way to parents, so a node finds all it needs when its turn
comes.  A second sweep in reverse order takes each node's siblings down to the
leaves as their proofs.  A task works on a subtree of three levels with a queue
of its own; Spark's shuffle takes digests from one layer of subtrees to the next.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from stallwatch.operators.common import global_row_number, materialize

FAN_IN = 16
LAYER_LEVELS = 3
LAYER_LEAVES = FAN_IN ** LAYER_LEVELS
NODE = "tree bigint, place bigint, nodes bigint, digest string"


def record_digest(values: list[Column]) -> Column:
    """SHA-256 of a row, in hex: each value as its length in bytes, a colon and its text; a null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def node_labels(leaves: int, total: int) -> list[int]:
    """The first label of each level of a subtree whose tree has ``total`` nodes on the lowest level.

    Labels ascend from the leaves to the root.  A tree is finished once one node remains.
    """
    firsts = [0, leaves]
    for _ in range(LAYER_LEVELS):
        if total <= 1:
            break
        leaves, total = -(-leaves // FAN_IN), -(-total // FAN_IN)
        firsts.append(firsts[-1] + leaves)
    return firsts


def subtree_digests(leaves: list[str], total: int) -> list[str]:
    """Digests of all nodes of a subtree by label; the last one is its root."""
    firsts = node_labels(len(leaves), total)
    known = list(leaves)
    level = 0
    # Digests on their way: the receiver's label first, then the sender's.
    queue = [(firsts[1] + i // FAN_IN, i, d) for i, d in enumerate(leaves)] if len(firsts) > 2 else []
    heapify(queue)
    while queue:
        label = queue[0][0]
        parts = []
        while queue and queue[0][0] == label:
            parts.append(heappop(queue)[2])
        digest = sha256("".join(parts).encode()).hexdigest()
        known.append(digest)
        while label >= firsts[level + 1]:
            level += 1
        if level + 2 < len(firsts):
            heappush(queue, (firsts[level + 1] + (label - firsts[level]) // FAN_IN, label, digest))
    return known


def subtree_proofs(digests: list[str], leaves: int, total: int, before: list[str], after: list[str]) -> list[tuple]:
    """For each leaf of a subtree the digests to put before and after its own, level by level up to the root.

    ``before`` and ``after`` are those of the subtree's own root.
    """
    firsts = node_labels(leaves, total)
    level = len(firsts) - 2
    proofs: list[tuple] = [((), ())] * leaves
    queue = [(-i, before, after) for i in range(firsts[level], firsts[level + 1])]
    heapify(queue)
    while queue:
        label, before, after = heappop(queue)
        label = -label
        while label < firsts[level]:
            level -= 1
        if not level:
            proofs[label] = before, after
            continue
        first = firsts[level - 1] + (label - firsts[level]) * FAN_IN
        run = digests[first:min(first + FAN_IN, firsts[level])]
        for i in range(len(run)):
            heappush(queue, (-(first + i), ["".join(run[:i]), *before], ["".join(run[i + 1:]), *after]))
    return proofs


def subtree_roots(table: pa.Table) -> pa.Table:
    """The root of one subtree, as a node of the next layer."""
    table = table.sort_by("place")
    total = table.column("nodes")[0].as_py()
    digests = subtree_digests(table.column("digest").to_pylist(), total)
    left = total if total <= 1 else -(-total // LAYER_LEAVES)
    return pa.table({"tree": table.column("tree").slice(0, 1), "place": pa.array([table.column("place")[0].as_py() // LAYER_LEAVES]),
                     "nodes": pa.array([left]), "digest": pa.array([digests[-1]])})


def layers_up(nodes: DataFrame, most_nodes: int) -> list[DataFrame]:
    """The layers of all trees, from the leaves up to one node for each tree."""
    layers = [nodes]
    while most_nodes > 1:
        subtree = F.expr(f"place div {LAYER_LEAVES}")
        layers.append(materialize(layers[-1].select("tree", "place", "nodes", "digest")
                                  .groupBy("tree", subtree).applyInArrow(subtree_roots, NODE)))
        most_nodes = -(-most_nodes // LAYER_LEAVES)
    return layers


def hand_down(layer: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs for the nodes of a layer, from the proofs of the layer above it.

    ``above`` has a row per subtree: ``tree``, ``place``, ``subroot`` and the
    proof, ``before`` and ``after``.  Each node of ``layer`` gets its own proof and
    the ``subroot`` of its tree, and keeps its other columns but ``nodes``.
    """
    kept = [f for f in layer.schema.fields if f.name != "nodes"]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)

    def deliver(nodes: pa.Table, roots: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        root = roots.select(["subroot", "before", "after"]).to_pylist()[0] if len(roots) else {}
        found = {f.name: nodes.column(f.name) for f in kept}
        proofs: list[tuple] = []
        if len(nodes):
            total, leaves = nodes.column("nodes")[0].as_py(), nodes.column("digest").to_pylist()
            proofs = subtree_proofs(subtree_digests(leaves, total), len(leaves), total, root["before"], root["after"])
        texts = pa.list_(pa.string())
        return pa.table({**found, "subroot": pa.array([root.get("subroot")] * len(nodes), pa.string()),
                         "before": pa.array([b for b, _ in proofs], texts), "after": pa.array([a for _, a in proofs], texts)})

    subtree = F.expr(f"place div {LAYER_LEAVES}")
    return (layer.withColumn("_subtree", subtree).groupBy("tree", "_subtree")
            .cogroup(above.select("tree", "place", "subroot", "before", "after").groupBy("tree", "place"))
            .applyInArrow(deliver, f"{ddl}, subroot string, before array<string>, after array<string>"))


def merkle_manifest(rows: DataFrame, group_col: str = "source", id_col: str = "doc_id", digest_col: str = "leaf",
                    carry: tuple = ()) -> DataFrame:
    """The proof of every row in a manifest of all rows.

    ``rows`` has a digest for each row, see :func:`record_digest`.  Within a
    group rows ascend by ``id_col``.  Sixteen digests in a row, or what is left
    at the end, make one digest of the level above, until one is left: the
    group's ``subroot``.  The groups' subroots, null first, likewise make the
    ``root``.

    Columns: those named ``carry``, ``doc_id``, ``leaf``, ``subroot``, ``root``,
    and the proof: ``before`` and ``after`` hold for each level the digests to
    put before and after the node's own.

    Repeated rows and rows that share an id are leaves of their own, in the order
    of their digests; null ids come first.  An empty table has no rows.
    """
    slim = rows.select(F.col(group_col).alias("_group"), F.col(id_col).alias("doc_id"), F.col(digest_col).alias("digest"), *carry)
    placed = global_row_number(slim, [F.col("doc_id").asc_nulls_first(), F.col("digest").asc()], ["_group"], "_place")
    counts = materialize(placed.groupBy("_group").agg(F.max("_place").alias("nodes")))
    trees = global_row_number(counts, [F.col("_group").asc_nulls_first()], (), "_tree").withColumnRenamed("_group", "_of")
    leaves = materialize(placed.join(trees, F.col("_group").eqNullSafe(F.col("_of"))).select(
        (F.col("_tree") - 1).alias("tree"), (F.col("_place") - 1).alias("place"), "nodes", "digest", "doc_id", *carry))
    n_trees, most = counts.agg(F.count("nodes"), F.max("nodes")).first()
    groups = layers_up(leaves, most or 0)
    top = layers_up(groups[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"),
                                      F.lit(n_trees).cast("bigint").alias("nodes"), "digest"), n_trees)
    root = top[-1].first()["digest"] if n_trees else None
    none = F.array().cast("array<string>")
    proofs = top[-1].select("tree", "place", F.lit(root).cast("string").alias("subroot"), none.alias("before"), none.alias("after"))
    for layer in reversed(top[:-1]):
        proofs = hand_down(layer, proofs)
    # A group's root is a leaf of the top tree: its place there is the group's number.
    roots = proofs.select(F.col("place").alias("tree"), "before", "after")
    proofs = groups[-1].join(roots, "tree").select("tree", "place", F.col("digest").alias("subroot"), "before", "after")
    if len(groups) == 1:
        found = leaves.join(proofs.drop("place"), "tree")
    for layer in reversed(groups[:-1]):
        found = proofs = hand_down(layer, proofs)
    return found.select(*carry, "doc_id", F.col("digest").alias("leaf"), "subroot",
                        F.lit(root).cast("string").alias("root"), "before", "after")


def folded_root(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf's digest leads to with a proof; equal to the manifest's root if the row is unchanged."""
    steps = F.zip_with(before, after, lambda b, a: F.struct(b.alias("before"), a.alias("after")))
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(
        F.concat(step["before"], digest, step["after"]).cast("binary"), 256))


def proof_digest(before: Column, after: Column) -> Column:
    """SHA-256 of all digests in a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda b, a: F.concat(b, a)), "").cast("binary"), 256)
