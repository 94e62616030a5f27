"""A cleaned table that is kept current file by file.

Exports land as files that are added and replaced over time. Cleaning all of them anew costs as
much as the whole history, so this table remembers which version of each file it holds. A
refresh cleans the files that are new or changed, in one Spark job, and leaves the others alone.

Layout: ``{table}_rows`` has one load for each refresh, with a folder per source file and, below
it, one per ``year``. ``{table}_months`` holds the sums of the same files by month, with the file
as a column: a folder per file would get a small part from every task. The list of current
files, ``{table}_files``, is written last and as a whole; readers start from it. A refresh that
stops before has therefore changed nothing, and the next one does its work again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.sources.store import LOAD_PREFIX, TableStore

_FILES = "source string, version string, load string, n_rows bigint"


@dataclass(frozen=True)
class SourceFile:
    """One version of a file: a new size or modification time makes a new version."""

    path: str
    version: str

    @property
    def source(self) -> str:
        """Short name of the file within the table; see :func:`_source`."""
        return hashlib.sha256(self.path.partition(":")[2].lstrip("/").encode()).hexdigest()[:24]


def _source() -> F.Column:
    """:attr:`SourceFile.source` of each row's file."""
    return F.substring(F.sha2(F.regexp_replace("_metadata.file_path", "^[^:]*:/*", ""), 256), 1, 24)


def data_files(spark: SparkSession, path: str) -> list[SourceFile]:
    """The data files at ``path``, a file or a folder of any depth; none if it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found.append(SourceFile(status.getPath().toUri().toString(), f"{status.getLen()}-{status.getModificationTime()}"))
    return sorted(found, key=lambda f: f.path)


class IncrementalTable:
    """A cleaned table with a date column ``ts``, and its sums by month.

    ``clean`` turns raw rows into table rows and keeps the column names it is given as
    ``keep``; ``summarise`` reduces rows to few, by the given columns and more of its own.
    """

    def __init__(
        self, store: TableStore, table: str, raw_schema: T.StructType, clean: Callable[[DataFrame, tuple[str, ...]], DataFrame],
        summarise: Callable[[DataFrame, tuple[str, ...]], DataFrame],
    ) -> None:
        self.store, self.table = store, table
        self._raw_schema, self._clean, self._summarise = raw_schema, clean, summarise

    def current(self) -> list[Row]:
        """The files that the table holds: source, version, load and number of rows."""
        path = self.store.latest(f"{self.table}_files")
        return self.store.spark.read.schema(_FILES).parquet(path).collect() if path else []

    def _raw(self, files: Iterable[SourceFile]) -> DataFrame:
        return self.store.spark.read.schema(self._raw_schema).parquet(*[f.path for f in files])

    def refresh(self, files: list[SourceFile], full: bool = False, accept: Callable[[int], None] = lambda n_rows: None) -> int:
        """Bring the table up to date with ``files``; returns the raw rows of the files that came.

        Files that are no longer listed leave the table. ``full`` cleans all files anew.
        ``accept`` gets the number of rows that the table would have and may raise, which leaves
        it as it was.
        """
        held = {} if full else {(r.source, r.version): r for r in self.current()}
        arrived = [f for f in files if (f.source, f.version) not in held]
        kept = [tuple(held[f.source, f.version]) for f in files if (f.source, f.version) in held]
        if not arrived and len(kept) == len(held) and held:
            return 0
        n_raw, new = 0, []
        if arrived:
            seen = Observation()  # counts the raw rows while they are cleaned
            raw = self._raw(arrived).withColumn("source", _source()).observe(seen, F.count(F.lit(1)).alias("n"))
            rows = self._clean(raw, ("source",)).withColumn("year", F.year("ts"))
            path = self.store.write(f"{self.table}_rows", rows.sortWithinPartitions("source", "year", "ts"), ("source", "year"))
            n_raw = seen.get["n"]
            load = path.rpartition(LOAD_PREFIX)[2]
            written = self.store.spark.read.schema(rows.schema).parquet(path)
            months = self._summarise(written, ("source",))
            months_path = self.store.write(f"{self.table}_months", months)
            counted = self.store.spark.read.schema(months.schema).parquet(months_path).groupBy("source").agg(F.sum("n_rows").alias("n"))
            counts = {r.source: r.n for r in counted.collect()}
            new = [(f.source, f.version, f"{load}/{months_path.rpartition(LOAD_PREFIX)[2]}", counts.get(f.source, 0)) for f in arrived]
        accept(sum(n for *_, n in kept + new))
        self.store.write(f"{self.table}_files", self.store.spark.createDataFrame(kept + new, _FILES).coalesce(1))
        return n_raw

    def _read(self, name: str, folders: list[str], schema: T.StructType) -> DataFrame:
        """Folders of one of the two tables, with ``load`` as a column."""
        spark, whole = self.store.spark, T.StructType([*schema.fields, T.StructField("load", T.StringType())])
        if not folders:
            return spark.createDataFrame([], whole)
        base = self.store.folder(f"{self.table}_{name}")
        return spark.read.schema(whole).option("basePath", base).parquet(*[f"{base}/{LOAD_PREFIX}{f}" for f in folders])

    @cached_property
    def _schemas(self) -> tuple[T.StructType, T.StructType]:
        raw = self.store.spark.createDataFrame([], self._raw_schema).withColumn("source", F.lit(""))
        rows = self._clean(raw, ("source",)).withColumn("year", F.year("ts"))
        return rows.schema, self._summarise(rows, ("source",)).schema

    def rows(self) -> DataFrame:
        """The table's rows, with the partition column ``year`` (NULL without a date)."""
        folders = [f"{r.load.split('/')[0]}/source={r.source}" for r in self.current() if r.n_rows]
        return self._read("rows", folders, self._schemas[0]).drop("source", "load")

    def months(self) -> DataFrame:
        """The sums of all current files, still apart for each file."""
        held = [(r.load.split("/")[1], r.source) for r in self.current() if r.n_rows]
        parts = self._read("months", sorted({load for load, _ in held}), self._schemas[1])
        current = F.concat_ws("/", "load", "source").isin([f"{load}/{source}" for load, source in held])
        return parts.filter(current).drop("source", "load")
