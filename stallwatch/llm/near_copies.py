"""Near-duplicate documents by an inverted join over the coordinates of MinHash signatures.

Texts with the same set of word shingles form a class, and one document stands
for it.  A class is posted under each (coordinate, value) pair of its signature:

- a pair that occurs once can't match anything and is dropped;
- of the others only a class's rarest ones are posted.  Classes that agree in
  ``least_matches`` coordinates always share one of those, while coordinates
  that half the corpus has, say from a common passage, are hardly ever posted.

Short postings are merged: all their classes are compared.  Long ones are
skipped, but for comparing each class with the most typical one.  That links
most of a large group.  The few that stay apart from it are looked up by their
rarest shingles, which sets that are similar enough always share.  So work
grows with the number of copies, not with its square.

Each pair is tested on the signatures and confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from stallwatch.llm.tasks import column_rows, record_batches
from stallwatch.operators.common import materialize
from stallwatch.operators.components import connected_components
from stallwatch.operators.similarity import leftover_pairs, similar_sets, with_both_ends

COORDINATES = 64
# Seven lanes of eight bits: all but the highest bit of each, and the lowest bit of each.
LANES = int("7f" * 7, 16)
LANE_ONES = int("01" * 7, 16)
# Sets with a similarity of 0.75 agree in fewer than 33 of 64 coordinates about once in 80,000 times.
LEAST_MATCHES = 33
_RANDOM = np.random.default_rng(20240607)
BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MASKS = _RANDOM.integers(0, 1 << 63, COORDINATES, dtype=np.uint64)
FACTORS = _RANDOM.integers(0, 1 << 62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Postings with more classes than this are skipped.
LONGEST_MERGED = 16
BASE = np.uint64(0x9E3779B97F4A7C15)
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted 64-bit codes of a text's distinct shingles of ``width`` words.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A text with fewer words is one shingle; without words there is none.
    """
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    inside = ~SPACES[data]
    edges = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    powers = np.cumprod(np.full(lengths.max(), BASE, dtype=np.uint64))
    words = scramble(np.add.reduceat(BYTE_CODES[LOWER[data[inside]]] * powers[place], firsts))
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        total = scramble(total + words[i:i + len(total)])
    return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each coordinate the smallest of the shingles' codes under its own scrambling."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        part = (shingles[None, start:start + 4096] ^ MASKS[:, None]) * FACTORS[:, None]
        least = np.minimum(least, part.min(axis=1))
    return (least >> np.uint64(33)).astype(np.int32)


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a 128-bit code of the set, and signature of each (key, text) row."""
    for batch in batches:
        schema = pa.schema([("doc_id", batch.schema.field(0).type), ("n_shingles", pa.int64()), ("code_a", pa.int64()),
                            ("code_b", pa.int64()), ("signature", pa.list_(pa.int32()))])

        def rows() -> Iterator[tuple]:
            for key, text in column_rows(iter([batch])):
                shingles = shingle_set(text)
                codes = [scramble(shingles ^ m).sum(dtype=np.uint64).astype(np.int64) for m in (BASE, FACTORS[0])]
                yield key, len(shingles), *codes, signature(shingles) if len(shingles) else None

        yield from record_batches(rows(), schema)


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each (key, text) row as signed integers, and the first half of its code."""
    for batch in batches:
        schema = pa.schema([("doc_id", batch.schema.field(0).type), ("code", pa.int64()), ("shingles", pa.list_(pa.int64()))])

        def rows() -> Iterator[tuple]:
            for key, text in column_rows(iter([batch])):
                shingles = shingle_set(text)
                yield key, scramble(shingles ^ BASE).sum(dtype=np.uint64).astype(np.int64), shingles.view(np.int64)

        yield from record_batches(rows(), schema)


def rare_postings(classes: DataFrame, least_matches: int) -> DataFrame:
    """``(id, posting, typical)``: each class under its rarest coordinate values that others have too.

    ``typical`` is larger the more classes share a class's coordinates.
    """
    coordinates = classes.select("id", F.posexplode("signature").alias("at", "value"))
    posted = coordinates.select("id", (F.shiftleft(F.col("at").cast("bigint"), 32) + F.col("value")).alias("posting"))
    shared = posted.groupBy("posting").agg(F.count("id").alias("n")).filter("n > 1")
    own = Window.partitionBy("id")
    ranked = posted.join(shared, "posting").select(
        "id", "posting", F.row_number().over(own.orderBy("n", "posting")).alias("rank"),
        F.count("posting").over(own).alias("shared"), F.sum(F.log("n")).over(own).alias("typical"))
    return ranked.filter(F.col("rank") <= F.col("shared") - (least_matches - 1)).select("id", "posting", "typical")


def agreement_codes(signature: Column) -> Column:
    """A signature as ten integers with seven coordinates of seven bits each, to compare them together."""
    lane = lambda i: F.shiftleft(F.pmod(F.element_at(signature, i + 1), F.lit(127)).cast("bigint"), 8 * (i % 7))
    lanes = [lane(i) for i in range(COORDINATES)]
    return F.array(*[reduce(Column.bitwiseOR, lanes[i:i + 7]) for i in range(0, COORDINATES, 7)])


def agreeing(x: str, y: str) -> Column:
    """In how many coordinates two signatures may agree, from their codes; never fewer than they do."""
    differing = [F.bit_count((F.get(x, F.lit(i)).bitwiseXOR(F.get(y, F.lit(i))) + F.lit(LANES)).bitwiseAND(F.lit(LANES + LANE_ONES)))
                 for i in range(-(-COORDINATES // 7))]
    return F.lit(COORDINATES) - reduce(Column.__add__, differing)


def stored_by_id(rows: DataFrame) -> DataFrame:
    """``rows`` stored in partitions by id, so that later joins on it need not shuffle them again."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(rows.repartition(partitions, "id").sortWithinPartitions("id"))


def confirmed_links(pairs: DataFrame, codes: DataFrame, sets: DataFrame, least_matches: int, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose signatures agree and whose full sets are similar enough."""
    sizes = 100 * F.least("a_n_shingles", "b_n_shingles") >= percent * F.greatest("a_n_shingles", "b_n_shingles")
    likely = materialize(with_both_ends(materialize(pairs), codes, ["n_shingles", "codes"])
                         .filter(sizes & (agreeing("a_codes", "b_codes") >= least_matches)).select("a", "b"))
    return materialize(similar_sets(likely, sets, percent))


def first_pairs(postings: DataFrame, heads: DataFrame) -> DataFrame:
    """All pairs of the classes in short postings, and in long ones each class with the most typical one."""
    short = postings.join(heads.filter(F.col("members") <= LONGEST_MERGED).select("posting"), "posting").select("posting", "id")
    merged = (short.withColumnRenamed("id", "a").join(short.withColumnRenamed("id", "b"), "posting")
              .filter(F.col("a") < F.col("b")).select("a", "b"))
    long = postings.join(heads.filter(F.col("members") > LONGEST_MERGED), "posting")
    return merged.union(long.filter(F.col("id") != F.col("head")).select("id", "head")).distinct()


def link_classes(postings: DataFrame, codes: DataFrame, sets: DataFrame, least_matches: int, percent: int) -> DataFrame:
    """``(id, component)`` of the classes that are linked with others, over all links between them."""
    heads = materialize(postings.groupBy("posting").agg(
        F.count("id").alias("members"), F.max(F.struct("typical", "id"))["id"].alias("head")).filter("members > 1"))
    links = confirmed_links(first_pairs(postings, heads), codes, sets, least_matches, percent)
    labels = connected_components(links).toDF("id", "component")
    long = postings.join(heads.filter(F.col("members") > LONGEST_MERGED).select("posting"), "posting")
    held = materialize(long.join(labels, "id", "left").select("id", "posting", F.coalesce("component", "id").alias("label")))
    mixed = held.groupBy("posting").agg(F.min("label").alias("first"), F.max("label").alias("last")).filter("first != last")
    apart = materialize(held.join(mixed.select("posting"), "posting").select("id", "label").distinct())
    if apart.isEmpty():
        return labels
    more = confirmed_links(leftover_pairs(apart, sets, percent), codes, sets, least_matches, percent)
    # The groups found so far are stars already, so joining them takes fewer rounds than all links would.
    return labels if more.isEmpty() else connected_components(labels.toDF("a", "b").union(more)).toDF("id", "component")


def near_copies(docs: DataFrame, percent: int = 75, least_matches: int = LEAST_MATCHES, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Groups of documents that are linked by similar shingle sets.

    Two documents are linked if 100 * intersection >= ``percent`` * union of
    their sets of five-word shingles.  One row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links, its
    own included) and ``kept`` (whether that is its own id).

    Documents without words, null texts included, are linked with nothing.  So
    are rows with a null id; they are kept.  Repeated rows are repeated in the
    result, and rows that share an id but not a text are linked by their own
    texts.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    key = texts.schema["doc_id"].dataType.simpleString()
    sketches = materialize(texts.mapInArrow(
        sketch, f"doc_id {key}, n_shingles bigint, code_a bigint, code_b bigint, signature array<int>"))
    same = ["n_shingles", "code_a", "code_b"]
    filled = sketches.filter("n_shingles > 0 and doc_id is not null")
    # A class is named after its smallest document.  The code tells texts with the same id apart.
    named = F.struct("doc_id", F.col("code_a").alias("code"))
    classes = materialize(filled.groupBy(*same).agg(F.min("doc_id").alias("doc_id")).select(*same, named.alias("id")))
    signatures = (filled.select("n_shingles", "signature", named.alias("id")).join(classes.select("id"), "id", "left_semi")
                  .dropDuplicates(["id"]))
    postings = materialize(rare_postings(signatures, least_matches))
    compared = materialize(postings.select("id").distinct())
    codes = stored_by_id(signatures.join(compared, "id").select("id", "n_shingles", agreement_codes(F.col("signature")).alias("codes")))
    sets = texts.join(compared.select("id.doc_id").distinct(), "doc_id").mapInArrow(
        full_sets, f"doc_id {key}, code bigint, shingles array<bigint>").select(F.struct("doc_id", "code").alias("id"), "shingles")
    sets = stored_by_id(sets.join(compared, "id", "left_semi").dropDuplicates(["id"]))
    labels = link_classes(postings, codes, sets, least_matches, percent)
    groups = classes.join(labels, "id", "left").select(*same, F.coalesce("component", "id")["doc_id"].alias("component_id"))
    found = sketches.join(groups, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component_id"))
    own = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"),
                        F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"))
