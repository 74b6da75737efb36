"""From raw documents to packed training sequences.

Poor and toxic documents go, one document of each group of near copies stays,
and what is left is packed.  Every stage but the last returns the columns of
``documents``; its result is written before the next stage reads it, so a run
that loses executors repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stallwatch.llm.bpe import tokenizer_path
from stallwatch.llm.near_copies import near_copies
from stallwatch.llm.quality import fit_quality, quality_score
from stallwatch.llm.slack_packing import pack_documents
from stallwatch.llm.toxicity import fit_toxicity, toxicity_scores
from stallwatch.session import new_run_folder

LEAST_QUALITY = 0.3
MOST_TOXICITY = 0.5


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    model = fit_quality(docs, labels(spark, tables_dir))
    return docs.filter(quality_score(model, F.col("text")) >= LEAST_QUALITY)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    chain = fit_toxicity(docs, labels(spark, tables_dir))
    return docs.filter(toxicity_scores(chain, F.col("text"))[chain.categories[-1]] < MOST_TOXICITY)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies; of rows equal in id and text, one stays as well."""
    copies = near_copies(docs).filter(~F.col("kept")).select("doc_id").distinct()
    by_id = docs.repartition("doc_id").dropDuplicates(["doc_id", "text"])
    return by_id.join(copies, "doc_id", "left_anti").select(*docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences, a row per piece of a document."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", good_documents),
    ("toxicity", clean_documents),
    ("near_copies", distinct_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over ``documents`` in ``tables_dir`` and return the packed sequences."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
