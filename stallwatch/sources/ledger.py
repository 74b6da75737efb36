"""A ledger of runs: each step of a run is a table that is written once.

A step counts only when its table is complete.  A run that was interrupted can be
repeated: finished steps are read back, unfinished ones start anew in a new
folder.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


class RunLedger:
    """The steps of all runs under one folder, which has one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def complete(self) -> dict[tuple[str, str], str]:
        """Folders of the complete steps, by run and step."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/*/*/_SUCCESS")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        paths = [str(f.getPath().getParent()).split("/") for f in found or []]
        return {(p[-2], p[-1].rsplit("-", 1)[0]): "/".join(p) for p in sorted(paths, reverse=True)}

    def store(self, run: str, step: str, make: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> str:
        """The folder of a step's table; ``make`` is called only if no earlier attempt completed it."""
        path = self.complete().get((run, step))
        if path is None:
            path = f"{self.folder}/{run}/{step}-{uuid.uuid4().hex[:12]}"
            make().write.partitionBy(*partition_by).parquet(path)
        return path

    def once(self, run: str, step: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The table of a step, made if no earlier attempt completed it."""
        return self.spark.read.parquet(self.store(run, step, make))
