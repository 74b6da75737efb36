"""Sharding by a hierarchical weighted hash tree: region, then rack, then shard.

At each level every child draws a number from the document's key and its own
name, scaled by its weight, and the best draw wins.  A child's draw depends on
nothing but itself, so when weights change, rows move only into or out of the
subtrees whose weights changed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, functions as F

from stallwatch.session import checkpoint_root


@dataclass(frozen=True)
class Node:
    """A region, rack or shard.  A leaf has a shard number; the others weigh what their leaves weigh."""

    name: str
    children: tuple["Node", ...] = field(default=())
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def storage_tree(shards: int, racks: int = 4, shards_per_rack: int = 5) -> Node:
    """A tree of equal shards that fills one region after another.

    A shard that begins a new region changes the weight of no other subtree,
    so the rows that move all go to it.
    """
    leaf = lambda i: Node(f"shard-{i}", shard=i)
    rack = lambda i: Node(f"rack-{i // shards_per_rack}",
                          tuple(leaf(j) for j in range(i, min(i + shards_per_rack, shards))))
    per_region = racks * shards_per_rack
    region = lambda i: Node(f"region-{i // per_region}",
                            tuple(rack(j) for j in range(i, min(i + per_region, shards), shards_per_rack)))
    return Node("root", tuple(region(i) for i in range(0, shards, per_region)))


def draw(node: Node, key: Column) -> Column:
    """A node's exponential draw for a key; a child wins as often as its share of the weight."""
    bits = F.xxhash64(F.lit(node.name), key).bitwiseAND(F.lit((1 << 52) - 1))
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 52))) / F.lit(float(node.weight))


def shard_of(tree: Node, key: Column) -> Column:
    """The shard that a key reaches by descending the tree."""
    if not tree.children:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return shard_of(tree.children[0], key)
    draws = [F.struct(draw(c, key).alias("draw"), F.lit(i).alias("child")) for i, c in enumerate(tree.children)]
    winner = F.least(*draws)["child"]
    if not any(c.children for c in tree.children):
        return F.element_at(F.array(*[F.lit(c.shard) for c in tree.children]), winner + 1)
    choice = F.when(winner == 0, shard_of(tree.children[0], key))
    for i, child in enumerate(tree.children[1:], 1):
        choice = choice.when(winner == i, shard_of(child, key))
    return choice


def number_slots(df: DataFrame, group: str, order: list[str], name: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, without bringing a group together.

    Each task sorts and numbers the rows that it holds; a small table of counts
    by task and group says where its numbers begin.  The sorted rows are kept in
    the checkpoint folder, so numbers stay the same if executors are lost.
    """
    checkpoint_root(df.sparkSession)
    held = (df.sortWithinPartitions(group, *order).withColumn("_task", F.spark_partition_id())
            .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    counts = held.groupBy("_task", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_task", group, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (held.join(starts, ["_task", group])
            .select(*df.columns, (F.col("_before") + F.col("_row") - F.col("_first")).cast("bigint").alias(name)))


def shard_documents(docs: DataFrame, tree: Node, grown: Node | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Each document's shard and its slot there.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16 for the
    record header; a null text has none), ``text_crc32``, ``shard``, ``slot``
    (from 0, without gaps) and ``grown_shard``, the shard under the ``grown``
    tree, or null without one.

    The key alone decides on the shard: equal keys, and all null keys, share
    one.  Repeated rows each take a slot.  Other columns are not read.
    """
    key = F.col("doc_id")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    placed = rows.select(
        "doc_id", (F.octet_length("text") + 16).cast("bigint").alias("size"), F.crc32("text").alias("text_crc32"),
        shard_of(tree, key).cast("int").alias("shard"),
        (shard_of(grown, key) if grown else F.lit(None)).cast("int").alias("grown_shard"))
    return number_slots(placed, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
