"""Cleaned tables stored as whole, atomically replaced loads.

Each write of a table goes to a fresh folder ``{warehouse}/{table}/load={id}``.
Spark's file commit protocol writes the ``_SUCCESS`` marker only after every
task has committed, so a folder without it is an interrupted load. Readers
always take the newest complete load. A rerun or a restart after a failure
therefore publishes a whole new table in one step and never exposes partial
or doubled rows. Earlier loads stay in place for audit and rollback; pruning
them is left to the warehouse's retention policy.

The warehouse folder must be shared by all executors (HDFS, S3, a mounted
volume); by default it lives under the session's checkpoint folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

LOAD_PREFIX = "load="
COMPLETE_MARKER = "_SUCCESS"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder.rstrip("/")


class TableStore:
    """Read and replace whole tables under one warehouse folder."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.warehouse = warehouse.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm

    def folder(self, table: str) -> str:
        """The folder with the loads of ``table``."""
        return f"{self.warehouse}/{table}"

    def complete_loads(self, table: str) -> list[str]:
        """Paths of the table's complete loads, oldest first."""
        fs, folder, jvm = self._fs(self.folder(table))
        if not fs.exists(folder):
            return []
        loads = []
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(LOAD_PREFIX):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), COMPLETE_MARKER)
                if fs.exists(marker):
                    loads.append(status.getPath().toString())
        return sorted(loads, key=lambda p: p.rsplit("/", 1)[-1])

    def latest(self, table: str) -> str | None:
        """Path of the newest complete load, listed anew so that other processes' loads are seen."""
        loads = self.complete_loads(table)
        return loads[-1] if loads else None

    def read(self, table: str) -> DataFrame:
        path = self.latest(table)
        if path is None:
            raise FileNotFoundError(f"no complete load of table {table} in {self.warehouse}")
        return self.spark.read.parquet(path)

    def write(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as a new complete load of ``table`` and return its path."""
        load_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.folder(table)}/{LOAD_PREFIX}{load_id}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return path

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Write a new load and return the table as read back from it (lineage cut)."""
        return self.spark.read.schema(df.schema).parquet(self.write(table, df))
