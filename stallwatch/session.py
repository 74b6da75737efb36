"""Session helpers: a configured SparkSession and the shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library relies on. Adaptive execution re-plans joins at run time
# (it turns a shuffle join into a broadcast only after measuring the small side)
# and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "stallwatch",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Return a session with the recommended settings (used by the CLI and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system.  A default is only set when
    the session has none (as in local tests); it lives under the session's
    warehouse folder, never in a machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = output_root(spark) + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables: the session's warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``; nothing is deleted."""
    return f"{output_root(spark)}/stallwatch/{job}/run-{uuid.uuid4().hex[:12]}"
