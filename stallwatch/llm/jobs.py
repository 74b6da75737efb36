"""Jobs over the tables of a folder, with their standard parameters.

``job(spark, tables_dir)`` reads ``documents``, ``labels``, ``pages`` or
``embeddings`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stallwatch.llm import (bpe, exact_search, fit_packing, manifest, multi_index, near_copies, quality, secret_scan,
                            sharding, slack_packing, toxicity, whitening)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def token_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as rows of a token-id matrix for training, whole documents kept together."""
    return fit_packing.pack_matrix_rows(table(spark, tables_dir, "documents"), bpe.tokenizer_path())


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors closest to every fiftieth one, by integer inner product of 8-bit fractions."""
    vectors = table(spark, tables_dir, "embeddings")
    found = exact_search.exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5, levels=256)
    return found.withColumn("score", F.expr("try_cast(score as bigint)"))


def shard_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in 40 shards, and where it would be with one shard more."""
    placed = sharding.shard_documents(table(spark, tables_dir, "documents"), sharding.storage_tree(40),
                                      sharding.storage_tree(41))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text decoded from them."""
    return bpe.token_digests(table(spark, tables_dir, "documents"), bpe.tokenizer_path())


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return slack_packing.piece_digests(
        slack_packing.pack_documents(table(spark, tables_dir, "documents"), bpe.tokenizer_path()))


def near_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth one, through an inverted multi-index."""
    vectors = table(spark, tables_dir, "embeddings")
    return multi_index.nearest_by_multi_index(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def held_out(key: Column) -> Column:
    """Whether a document is kept out of training: a fifth of all, by the checksum of its id."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by a model that learns from four fifths of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, table(spark, tables_dir, "labels"), keep=~held_out(F.col("id")))
    return quality.score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each toxicity category for every document."""
    docs = table(spark, tables_dir, "documents")
    return toxicity.score_documents(docs, toxicity.fit_toxicity(docs, table(spark, tables_dir, "labels")))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents, and which document of each group to keep."""
    return near_copies.near_copies(table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading components, scaled to unit variance."""
    return whitening.whiten_vectors(table(spark, tables_dir, "embeddings"))


def manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest of all documents, checked against a copy in which some texts have lost their capitals.

    The copy stands for data that was altered on its way.  A fifth of the
    documents, by the checksum of the id, are altered; each is found by its proof
    unless its text had no capitals.
    """
    docs = table(spark, tables_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    digest = lambda text: manifest.record_digest([*map(F.col, columns), text])
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.translate("text", capitals, capitals.lower())
    leaves = docs.select("source", "doc_id", digest(F.col("text")).alias("leaf"),
                         F.when(held_out(F.col("doc_id")), digest(altered)).alias("received"))
    proofs = manifest.merkle_manifest(leaves, carry=("received",))
    folded = proofs.withColumn("folded_root", manifest.folded_root(F.coalesce("received", "leaf"), F.col("before"), F.col("after")))
    return folded.select("doc_id", "leaf", "subroot", "root",
                         manifest.proof_digest(F.col("before"), F.col("after")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def secret_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known format, where, and where guarded values are."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] != "value")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
