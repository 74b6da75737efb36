"""Read the monitoring tables from a folder of Parquet files with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwatch.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    The declared schema is applied so no inference job runs and columns keep
    their types; Parquet then prunes columns and pushes filters into the scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the six monitoring tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
