"""Shared-folder tables, bounded key filters and Arrow helpers for the operators of this package."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A key filter has 2**FILTER_BITS bits (2 MB), whatever the number of keys.
FILTER_BITS = 24
_ROW_BITS = 15  # bits that one row of a bitmap aggregate holds


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the checkpoint folder that all executors share.

    The session's ``spark.checkpoint.dir`` names that folder; a session without
    one has to set it, as a machine's own folders are not visible to the others.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{base.rstrip('/')}/llm-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once as Parquet in the shared folder and read back.

    This cuts the lineage, so a lost executor costs only the tasks it was running,
    and lets later joins deal the rows out anew, which is what allows Spark to split
    a partition that holds a hot key.
    """
    path = shared_folder(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_text(column: str) -> Column:
    """The text column with NULL as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def key_slot(*columns: str) -> Column:
    """The bit of a key filter that stands for these columns' values."""
    return F.xxhash64(*columns).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))


def slot_filter(slots: DataFrame) -> DataFrame:
    """The filter with the bits in column ``slot`` set, as at most 512 rows of 4 KB."""
    row, bit = F.shiftright("slot", _ROW_BITS), F.col("slot").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return stored(slots.groupBy(row.alias("_filter_row")).agg(F.bitmap_construct_agg(bit).alias("_filter_bits")))


def key_filter(keys: DataFrame, *columns: str) -> DataFrame:
    """A filter of fixed size over the keys in ``columns``; see :func:`may_hold`."""
    return slot_filter(keys.select(key_slot(*columns).alias("slot")))


def may_hold(df: DataFrame, keys: DataFrame, *columns: str, flag: str) -> DataFrame:
    """``df`` with boolean ``flag``: false only where the row's key is surely not in the filter.

    The filter is broadcast, which its fixed size allows. Rows without the flag can skip
    a join with the keys, and so their shuffle; the join then settles the few that share a
    bit by chance. With very many keys more rows take the join, and results stay the same.
    """
    slot = key_slot(*columns)
    byte = F.substr("_filter_bits", F.shiftright(slot.bitwiseAND(F.lit((1 << _ROW_BITS) - 1)), 3).cast("int") + 1, F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    bit = F.call_function("shiftright", value, slot.bitwiseAND(F.lit(7)).cast("int")).bitwiseAND(F.lit(1))
    joined = df.withColumn("_filter_row", F.shiftright(slot, _ROW_BITS)).join(F.broadcast(keys), "_filter_row", "left")
    return joined.withColumn(flag, F.coalesce(bit == 1, F.lit(False))).drop("_filter_row", "_filter_bits")


def without(docs: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """``docs`` less the rows whose id is in ``dropped``; rows with a NULL id stay.

    Only rows whose id may be among the dropped are shuffled.
    """
    dropped = stored(dropped.select(id_col))
    checked = may_hold(docs, key_filter(dropped, id_col), id_col, flag="__maybe")
    rest = checked.where("__maybe").join(dropped, id_col, "left_anti")
    return checked.where("NOT __maybe").select(*docs.columns).union(rest.select(*docs.columns))


def filter_bytes(keys: DataFrame) -> np.ndarray:
    """A key filter as one array of 2**FILTER_BITS / 8 bytes, for use in Arrow functions."""
    out = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row, bits in keys.collect():
        at = row << (_ROW_BITS - 3)
        out[at : at + len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def holds(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which of the slots (0 to 2**FILTER_BITS - 1) have their bit set."""
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in slices of few rows and about ``size`` bytes of text, to bound what a function holds at once.

    A row with more text than that is a slice of its own.
    """
    for batch in batches:
        sizes = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
                sizes += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            until = min(at + rows, max(at + 1, int(np.searchsorted(ends, before + size, "right"))))
            yield batch.slice(at, until - at)
            at = until


def as_bytes(column: pa.Array) -> list[bytes]:
    """A text or binary column as bytes, NULL as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def add_columns(
    df: DataFrame, added: str, compute: Callable[[pa.RecordBatch], list[pa.Array]], rows: int = 1000, size: int = 2 << 20
) -> DataFrame:
    """``df`` with the columns of DDL schema ``added``, computed from Arrow batches.

    Columns of ``df`` with those names are replaced.
    """
    fields = T.StructType.fromDDL(added).fields
    names = {f.name for f in fields}
    df = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in names])
    schema = T.StructType(df.schema.fields + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, rows, size):
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch)], names=schema.names)

    return df.mapInArrow(run, schema)


def attach(docs: DataFrame, found: DataFrame, id_col: str) -> DataFrame:
    """``docs`` with the columns of ``found`` (one row per id), NULL where it has none.

    Only rows whose id may be in ``found`` are shuffled.
    """
    found = stored(found)
    new = [F.lit(None).cast(f.dataType).alias(f.name) for f in found.schema if f.name != id_col]
    checked = may_hold(docs, key_filter(found, id_col), id_col, flag="__maybe")
    joined = checked.where("__maybe").join(found, id_col, "left").drop("__maybe")
    return checked.where("NOT __maybe").drop("__maybe").select("*", *new).unionByName(joined)
