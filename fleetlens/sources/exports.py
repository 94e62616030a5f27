"""CSV exports whose headers, column order and optional columns changed over time.

A folder of exports can hold files of several layouts. The header line of each
file is read first; files with the same header are then read together, and
columns are taken by position, so renamed, reordered and repeated headers each
land in the right column.

Quoted values may hold line breaks, which is why CSV readers give a whole file to
one task. Here a file is split at any line: quotes counted in each part tell
whether the next part begins inside a quoted value.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.sources.feeds import RAW_SCHEMAS
from fleetlens.sources.headers import FEED_RULES, resolve_positions

_READERS = 16


def _files(spark: SparkSession, path: str) -> list[str]:
    """The data files at ``path``, a file or a folder with any depth; hidden and marker files are left out."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        if status.getLen() > 0 and not status.getPath().getName().startswith(("_", ".")):
            found.append(status.getPath().toString())
    return sorted(found)


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The header fields of one file; only its first lines are read."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = lines.readLine() or ""
        while text.count('"') % 2 and (more := lines.readLine()) is not None:  # a quoted line break
            text += "\n" + more
    finally:
        stream.close()
    return tuple(next(csv.reader([text.removeprefix("\ufeff")]), ()))


_PARTS = "file string, block bigint, part int, record string"


def _whole_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the lines of each part of a file to records, without the file's header.

    ``part`` is 0 for whole records. What is left at a part's edges is marked 1 (the end of a
    record begun earlier), 2 (a whole part inside one value) or 3 (the beginning of a record).
    """
    at, held, begun_before, skip = None, [], False, False
    for batch in batches:
        out: list[tuple[str, int, int, str]] = []
        for file, block, opened, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (file, block) != at:
                if held:
                    out.append((*at, 2 if begun_before else 3, "\n".join(held)))
                at, held, begun_before, skip, inside = (file, block), [], opened == 1, block == 0, opened == 1
            inside ^= line.count('"') % 2 == 1
            held.append(line)
            if not inside:
                if not skip:
                    out.append((file, block, int(begun_before), "\n".join(held)))
                held, begun_before, skip = [], False, False
        yield pa.RecordBatch.from_pylist([dict(zip(("file", "block", "part", "record"), x, strict=True)) for x in out], _ARROW)
    if held:
        yield pa.RecordBatch.from_pylist([{"file": at[0], "block": at[1], "part": 2 if begun_before else 3, "record": "\n".join(held)}], _ARROW)


_ARROW = pa.schema([("file", pa.string()), ("block", pa.int64()), ("part", pa.int32()), ("record", pa.string())])


def read_records(spark: SparkSession, files: list[str]) -> DataFrame:
    """The CSV records (column ``record``) of files with a header, read by as many tasks as their size allows.

    A value that holds a quote has to be quoted, with its quotes doubled. Blank records are left out.
    """
    lines = spark.read.option("lineSep", "\n").text(files)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counted = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opened = counted.select("file", "block", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).cast("int").alias("opened"))
    # One row for each part of a file, so it is small beside the files themselves.
    found = lines.join(F.broadcast(opened), ["file", "block"]).select("file", "block", "opened", "value").mapInArrow(_whole_lines, _PARTS)

    # At most two pieces of each part are joined: a record begins with a 3 and takes what follows up to a 1.
    pieces = found.where("part > 0")
    number = F.sum((F.col("part") == 3).cast("int")).over(Window.partitionBy("file").orderBy("block", "part"))
    joined = pieces.withColumn("number", number).groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("block", "part", "record"))).alias("all"))
    joined = joined.select(F.array_join(F.transform("all", lambda p: p.record), "\n").alias("record"))
    return found.where("part = 0").select("record").union(joined).where("trim(BOTH '\r' FROM record) != ''")


def read_layouts(spark: SparkSession, path: str, feed: str, line_breaks: bool = True) -> list[DataFrame]:
    """The exports at ``path``, one DataFrame for each header layout, with the feed's fixed column names.

    Columns that a layout lacks are absent. Empty values are NULL; others stay
    as exported. Values may hold line breaks; ``line_breaks=False`` saves the search
    for them in exports without any.
    """
    files = _files(spark, path)
    with ThreadPoolExecutor(_READERS) as pool:
        headers = list(pool.map(lambda file: _header(spark, file), files))
    layouts: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for file, header in zip(files, headers, strict=True):
        layouts[header].append(file)
    if not layouts:
        raise FileNotFoundError(f"no export with a header at {path}")
    options = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    reader = spark.read.options(header=True, enforceSchema=True, **options)
    out = []
    for header, group in layouts.items():
        by_position = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(header))])
        places = resolve_positions(list(header), feed) if feed in FEED_RULES else {h: i for i, h in enumerate(header)}
        types = {f.name: f.dataType for f in RAW_SCHEMAS[feed].fields} if feed in RAW_SCHEMAS else {}
        columns = [F.nullif(F.col(f"_{i}"), F.lit("")).cast(types.get(name, T.StringType())).alias(name) for name, i in places.items()]
        if line_breaks:
            parsed = F.from_csv(F.rtrim(F.col("record"), F.lit("\r")), by_position.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), options)
            rows = read_records(spark, group).select(parsed.alias("row")).select("row.*")
        else:
            rows = reader.schema(by_position).csv(group)
        out.append(rows.select(*columns))
    return out
