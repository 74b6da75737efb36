"""Near-duplicate batch texts: groups of statement shapes whose word sequences largely agree.

Batch texts that differ beyond literal values (an extra column, a different
comment, a reordered IN list) are grouped by the similarity of their token
shingles.  Pairs of shapes are linked only once their full shingle sets are
found to be similar enough, and groups are the connected components of these
links, so shapes that merely share common phrases stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from stallwatch.operators.analysis import fingerprint
from stallwatch.operators.common import broadcast_if_small, materialize
from stallwatch.operators.components import connected_components

# Shapes are near copies if their sets of five-word shingles have at least this share in common.
LEAST_PERCENT = 75
# So many pairs with the same end are tested by one task.
PAIRS_A_TASK = 1000


def tokens(text: Column) -> Column:
    """Words, literal placeholders and identifiers of a statement shape."""
    return F.filter(F.split(text, r"[^\p{L}\p{N}_?@#$.]+"), lambda t: t != "")


def with_both_ends(pairs: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs ``(a, b)`` with columns of both, named ``a_...`` and ``b_...``.

    ``pairs`` is a stored table.  An end that is in very many pairs, as ``b``, is
    copied to several tasks; there are few such ends, so finding them moves no pairs.
    """
    many = broadcast_if_small(materialize(
        pairs.groupBy("b").agg(F.expr(f"count(a) div {PAIRS_A_TASK}").alias("more")).filter("more > 0")))
    dealt = pairs.join(many, "b", "left").select("*", F.pmod(F.xxhash64("a"), F.coalesce("more", F.lit(0)) + 1).alias("task"))
    first = table.select(F.col("id").alias("a"), *[F.col(c).alias(f"a_{c}") for c in columns])
    second = table.join(many.withColumnRenamed("b", "id"), "id", "left").select(
        F.col("id").alias("b"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("more", F.lit(0)))).alias("task"),
        *[F.col(c).alias(f"b_{c}") for c in columns])
    return dealt.drop("more").join(first, "a").join(second, ["b", "task"]).drop("task")


def similar_sets(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose sets have at least ``percent`` of their union in common.

    ``sets`` has ``id`` and ``shingles``, an array without repeats.
    """
    both = with_both_ends(pairs, sets, ["shingles"]).select(
        "a", "b", F.size(F.array_intersect("a_shingles", "b_shingles")).alias("shared"),
        (F.size("a_shingles") + F.size("b_shingles")).alias("sizes"))
    return both.filter(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b")


def size_class(n: Column) -> Column:
    """A number for sizes that differ by a tenth at most."""
    return F.floor(10 * F.log(n)).cast("int")


def leftover_pairs(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets with different labels that may be similar, found by their rarest shingles.

    ``apart`` has ``id`` and ``label``.  Shingles are ordered by rarity.  Two sets
    have to share enough of them that the first shared one comes early in both;
    how early depends on their sizes.  Of two labels under a shingle one is not
    the most frequent there, so only those sets look for partners.
    """
    shingles = sets.join(apart, "id").select("id", "label", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count("id").alias("holders")).filter("holders > 1")
    own = Window.partitionBy("id")
    placed = shingles.join(shared, "shingle").select(
        "id", "label", "n", "shingle",
        # Shingles that no other set has come first.
        (F.col("n") - F.count("shingle").over(own) + F.row_number().over(own.orderBy("holders", "shingle"))).alias("place"))
    # Sets of a and b shingles are similar if they share percent / (100 + percent) * (a + b).
    early = materialize(placed.filter(100 * (F.col("n") - F.col("place") + 1) >= percent * F.col("n")))
    counts = early.groupBy("shingle", "label").agg(F.count("id").alias("members"))
    usual = counts.groupBy("shingle").agg(F.max(F.struct("members", "label"))["label"].alias("usual"), F.count("label").alias("labels"))
    open_ones = early.join(usual.filter("labels > 1"), "shingle").select(
        "*", (F.col("label") != F.col("usual")).alias("lone"), (F.col("n") - F.col("place") + 1).alias("rest"))
    smaller = open_ones.filter((100 + percent) * F.col("rest") >= 2 * percent * F.col("n")).select(
        "shingle", size_class(F.col("n")).alias("class"), F.col("id").alias("a"), F.col("label").alias("a_label"),
        F.col("n").alias("a_n"), F.col("rest").alias("a_rest"), F.when(F.col("lone"), 0).otherwise(1).alias("meets"))
    # The largest size of a smaller partner that what is left of this set allows.
    most = F.least(F.col("n"), F.floor((100 + percent) * F.col("rest") / percent).cast("int") - F.col("n"))
    least = F.ceil(percent * F.col("n") / 100).cast("int")
    larger = open_ones.filter(most >= least).select(
        "shingle", F.explode(F.sequence(size_class(least), size_class(most))).alias("class"), F.col("id").alias("b"),
        F.col("label").alias("b_label"), F.col("n").alias("b_n"), F.col("rest").alias("b_rest"), "lone")
    # Lone sets meet all others (0), and the rest meets lone ones only (1).
    larger = larger.select("*", F.explode(F.when(F.col("lone"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("meets"))
    fits = ((F.col("a_label") != F.col("b_label")) & (F.col("a_n") <= F.col("b_n"))
            & ((100 + percent) * F.least("a_rest", "b_rest") >= percent * (F.col("a_n") + F.col("b_n"))))
    return smaller.join(larger, ["shingle", "class", "meets"]).filter(fits).select("a", "b").distinct()


def word_shingles(words: Column, width: int = 5) -> Column:
    """Codes of the distinct runs of ``width`` words; fewer words are one run, and no words give none."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(1)))
    runs = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width)))
    return F.when(F.size(words) > 0, F.array_distinct(runs)).otherwise(F.array().cast("array<bigint>"))


def similar_groups(sets: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """``(id, component)`` of the sets that are similar to others, directly or through others.

    ``sets`` is a stored table with ``id`` and ``shingles``.  Each set is first
    compared with the set under each of its shingles that has most in common
    with all.  That links most of a large group; :func:`leftover_pairs` finds
    every link that is missing.
    """
    held = sets.select("id", F.explode("shingles").alias("shingle"))
    shared = held.groupBy("shingle").agg(F.count("id").alias("holders")).filter("holders > 1")
    usual = held.join(shared, "shingle").groupBy("id").agg(F.sum(F.log("holders")).alias("typical"))
    usual = materialize(usual)
    heads = held.join(usual, "id").groupBy("shingle").agg(F.max(F.struct("typical", "id"))["id"].alias("b"))
    first = held.join(heads, "shingle").filter(F.col("id") != F.col("b")).select(F.col("id").alias("a"), "b").distinct()
    links = materialize(similar_sets(materialize(first), sets, percent))
    labels = sets.select("id").join(connected_components(links).toDF("id", "component"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("label"))
    more = materialize(similar_sets(materialize(leftover_pairs(materialize(labels), sets, percent)), sets, percent))
    return connected_components(links.union(more)).toDF("id", "component")


def near_duplicate_batches(events: DataFrame) -> DataFrame:
    """Groups of two or more distinct timed-out batch texts that are near copies.

    Returns one row per member text: ``group_key`` (smallest statement shape in
    the group), the text, its shape and timeouts, and the group's number of
    texts and timeouts.
    """
    texts = materialize(events.filter((F.col("query_type") == "batch") & F.col("sql_text").isNotNull())
                        .groupBy("sql_text").agg(F.count(F.lit(1)).alias("n_timeouts"))
                        .withColumn("shape", fingerprint(F.col("sql_text"))))
    # Texts with the same shape have the same shingles, so distinct shapes are
    # compared and texts inherit their shape's group.  Storing keeps the ids stable.
    shapes = materialize(texts.select("shape").distinct().withColumn("id", F.monotonically_increasing_id()))
    words = shapes.select("id", tokens(F.lower("shape")).alias("words"))
    linked = similar_groups(materialize(words.select("id", word_shingles(F.col("words")).alias("shingles"))))
    placed = materialize(shapes.join(linked, "id", "left").select("id", "shape", F.coalesce("component", "id").alias("component_id")))
    names = placed.groupBy("component_id").agg(F.min("shape").alias("group_key"))
    members = texts.join(placed, "shape")
    groups = (members.groupBy("component_id")
              .agg(F.count(F.lit(1)).alias("group_texts"), F.sum("n_timeouts").alias("group_timeouts"))
              .filter(F.col("group_texts") >= 2))
    return (members.join(groups.join(names, "component_id"), "component_id")
            .select("group_key", "sql_text", "shape", "n_timeouts", "group_texts", "group_timeouts"))
