"""Connected components of large graphs in few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stallwatch.operators.common import materialize


def is_settled(links: DataFrame) -> bool:
    """Whether every ``node`` has one link only and no ``root`` has a link of its own."""
    ends = links.select("node", F.lit(1).alias("links"), F.lit(0).alias("held")).union(
        links.select("root", F.lit(0), F.lit(1)))
    open_nodes = ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("held").alias("held")).filter(
        "links > 1 or (links = 1 and held = 1)")
    return open_nodes.isEmpty()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with an edge; the component is its smallest node.

    Alternates two steps: every node links its larger neighbours, then its
    smaller ones, to the smallest node it knows.  It ends when every node has
    one link, to a node that has none itself: the smallest of its component.
    The distance to a component's smallest node shrinks by a factor each round,
    so long chains need few rounds, and no neighbourhood is held in one task.
    Edges are stored after each round, which keeps lineage short.  Nodes may be
    of any type that can be ordered; edges with a null end and loops are ignored.
    """
    low, high = F.least(F.col(a), F.col(b)), F.greatest(F.col(a), F.col(b))
    kept = edges.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    current = materialize(kept.select(high.alias("node"), low.alias("root")).distinct())
    while not is_settled(current):
        both = current.union(current.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("root")).withColumn("root", F.least("node", "root"))
        # Larger neighbours link to the smallest node in the neighbourhood.
        larger = (current.toDF("other", "node").join(least, "node")
                  .select(F.col("other").alias("node"), "root").distinct())
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        # So do smaller neighbours, and the node itself.
        smaller = (larger.join(smallest, "node").filter(F.col("root") != F.col("least"))
                   .select(F.col("root").alias("node"), F.col("least").alias("root")))
        current = materialize(smaller.union(smallest.toDF("node", "root")).distinct())
    return current.select("node", F.col("root").alias("component")).union(
        current.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct())


def hub_components(links: DataFrame, node_cols: list[str], hub_cols: list[str], label_col: str) -> DataFrame:
    """Components of nodes that share hubs: ``node_cols`` and ``component``, the smallest label in it.

    ``links`` has a row per node and hub, with the node's label.  Each hub links
    its nodes to its smallest node only, so a hub with many nodes adds as many
    edges as nodes, not as many as pairs.
    """
    held = materialize(links.select(F.struct(*node_cols).alias("node"), F.struct(*hub_cols).alias("hub"),
                                    F.col(label_col).alias("label")))
    hubs = held.groupBy("hub").agg(F.min("node").alias("first"))
    found = connected_components(held.join(hubs, "hub").select("node", "first"), "node", "first")
    labels = held.groupBy("node").agg(F.min("label").alias("label")).join(found, "node", "left")
    labels = materialize(labels.withColumn("component", F.coalesce("component", "node")))
    names = labels.groupBy("component").agg(F.min("label").alias("name"))
    return labels.join(names, "component").select("node.*", F.col("name").alias("component"))
