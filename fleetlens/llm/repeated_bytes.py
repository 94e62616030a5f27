"""Removal of long byte strings that also occur elsewhere.

A window of 400 bytes is found again through its anchor: of the first 300 positions, the one
whose next eight bytes have the smallest hash. Equal windows have equal anchors, so only the
suffixes at anchors have to be sorted. Every task sorts those of its documents, the sorted
runs are exchanged front-coded and merged, and suffixes that agree with a neighbour over the
101 bytes that any window has after its anchor are candidates. An exact check of the windows
around these follows; it compares digests of whole strings, for groups of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.suffix_runs import front_coded, merged
from fleetlens.llm.tables import FILTER_BITS, add_columns, as_bytes, attach, filter_bytes, holds, key_filter, may_hold, slot_filter, small_batches, stored

WINDOW = 400
_CHOICE = 300  # positions of a window that may be its anchor
_SUFFIX = WINDOW - _CHOICE + 1  # bytes from the anchor on that every window has
_BLOCKS = (64, 8)  # windows checked together, first and where that does not settle them
_SLOTS = (1 << FILTER_BITS) - 1
_NEAR = 1 << 16  # bytes of text, about, whose hashes are compared at once, to stay in the processor's cache
_POSITION = np.uint64((1 << 31) - 1)  # the same for all texts, so that equal windows compare equal hashes


def anchors(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rows (document, first window, last window, anchor) over concatenated documents.

    All windows that start from first to last have that anchor; of equal hashes the leftmost counts.
    """
    starts = np.r_[0, ends[:-1]]
    found = [np.empty((0, 4), np.int64)]
    long = np.flatnonzero(ends - starts >= WINDOW)
    groups = np.flatnonzero(np.diff(starts[long] // _NEAR)) + 1
    for docs in np.split(long, groups) if len(long) else ():
        base = starts[docs[0]]
        near = data[base : ends[docs[-1]]]
        # the eight bytes from each position on, hashed, with the position in the low bits
        lowest = np.ndarray(len(near) - 7, "<u8", near, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
        lowest ^= lowest >> np.uint64(32)
        lowest *= np.uint64(0xD6E8FEB86659FD93)
        lowest &= ~_POSITION
        lowest |= np.arange(len(lowest), dtype=np.uint64)
        width = 1
        while 2 * width <= _CHOICE:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        lowest = np.minimum(lowest[: len(lowest) - (_CHOICE - width)], lowest[_CHOICE - width :])

        opening = starts[docs] - base
        first = np.union1d(np.flatnonzero(lowest[1:] != lowest[:-1]) + 1, opening)
        doc = docs[np.searchsorted(opening, first, "right") - 1]
        last = np.minimum(np.r_[first[1:], len(lowest)] - 1, ends[doc] - base - WINDOW)
        inside = first <= last  # other windows reach into the next document
        doc, first, last = doc[inside], first[inside], last[inside]
        at = (lowest[first] & _POSITION).astype(np.int64)
        found.append(np.stack([doc, first + base, last + base, at + base], 1))
    return np.concatenate(found)


def _joined(column: pa.Array) -> tuple[bytes, np.ndarray]:
    texts = as_bytes(column)
    return b"".join(texts), np.cumsum([len(t) for t in texts], dtype=np.int64)


def _repeated_suffixes(docs: DataFrame, text_at: int, run_bytes: int = 1 << 24) -> np.ndarray:
    """Filter over the hashes of anchor suffixes that occur more than once."""
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(strings: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Sorted runs, one a bucket; equal suffixes go as one, marked as repeated."""
        order = np.argsort(strings.view(f"S{_SUFFIX}").ravel(), kind="stable")
        strings = strings[order]
        new = np.r_[True, (strings[1:] != strings[:-1]).any(1)]
        again = np.diff(np.r_[np.flatnonzero(new), len(strings)]) > 1
        strings = strings[new]
        mixed = np.zeros(len(strings), np.uint64)
        for part in np.ascontiguousarray(strings[:, :32]).view(np.uint64).T:
            mixed = (mixed ^ part) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(31)
        bucket = (mixed % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        rows = [(int(bucket[part[0]]), *front_coded(strings[part]), again[part].tobytes()) for part in np.split(order, cuts)]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), [pa.int32(), *[pa.binary()] * 3], strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=["bucket", "shared", "tails", "again"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in small_batches(batches):
            text, ends = _joined(batch.column(text_at))
            data = np.frombuffer(text, np.uint8)
            at = anchors(data, ends)[:, 3]
            waiting.append(data[at[:, None] + np.arange(_SUFFIX)])
            size += len(text)
            if size >= run_bytes:
                yield from run(np.concatenate(waiting)) if sum(map(len, waiting)) else ()
                waiting, size = [], 0
        if sum(map(len, waiting)):
            yield from run(np.concatenate(waiting))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, group in groupby(rows, lambda row: row[0]):
            group = list(group)
            slots, before = [], None
            for string, shared in merged([row[1:3] for row in group], _SUFFIX):
                if shared == _SUFFIX and string != before:
                    slots.append(_slot(string))
                    before = string
            for _, shared, tails, again in group:  # those that one run already had twice
                if any(again):
                    strings = merged([(shared, tails)], _SUFFIX)
                    slots += [_slot(s) for (s, _), twice in zip(strings, again, strict=True) if twice]
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64())], names=["slot"])

    sorted_runs = docs.mapInArrow(runs, "bucket int, shared binary, tails binary, again binary")
    slots = sorted_runs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(merge, "slot bigint")
    return filter_bytes(slot_filter(slots))


def _slot(string: bytes) -> int:
    return xxhash.xxh3_64_intdigest(string) & _SLOTS


def _with_candidates(docs: DataFrame, suffixes: Broadcast) -> DataFrame:
    """(id, text, places) of the documents in which an anchor's suffix may be repeated.

    ``places`` has 64-bit integers: first window, last window and anchor, counted from the text's
    start. Written once, so that later passes neither look for anchors nor read other documents.
    """
    id_type = docs.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text, ends = _joined(batch.column(1))
            found = anchors(np.frombuffer(text, np.uint8), ends)
            slots = np.array([_slot(text[a : a + _SUFFIX]) for a in found[:, 3].tolist()], np.int64)
            found = found[holds(suffixes.value, slots)]
            found = found[np.argsort(found[:, 0], kind="stable")]
            kept, first = np.unique(found[:, 0], return_index=True)
            places = found[:, 1:] - np.r_[0, ends[:-1]][found[:, 0], None]
            packed = [places[i:j].tobytes() for i, j in pairwise([*first, len(places)])]
            rows = batch.take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(packed, pa.binary())], names=["id", "text", "places"])

    return stored(docs.mapInArrow(run, f"id {id_type}, text string, places binary"))


def _places(packed: list[bytes], ends: np.ndarray) -> np.ndarray:
    """Rows (document, first window, last window, anchor, document start, document end) of concatenated documents, from each one's own."""
    doc, starts = np.repeat(np.arange(len(packed)), [len(p) // 24 for p in packed]), np.r_[0, ends[:-1]]
    found = np.frombuffer(b"".join(packed), np.int64).reshape(-1, 3) + starts[doc, None]
    return np.c_[doc, found, starts[doc], ends[doc]]


def _counted_up(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``first`` to its ``last``, after the rows that they are of."""
    count = last - first + 1
    row = np.repeat(np.arange(len(count)), count)
    return row, np.arange(len(row)) - (np.cumsum(count) - count - first)[row]


def _digests(text: bytes, start: np.ndarray, end: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Rows (high, low) with the digests of parts of the text."""
    digest = xxhash.xxh3_128_digest
    parts = zip(start.tolist(), end.tolist(), seed.tolist(), strict=True)
    return np.frombuffer(b"".join([digest(text[a:b], s) for a, b, s in parts]), "<i8").reshape(-1, 2)


def _cut(text: bytes, places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places' windows in blocks of ``width``, cut at fixed distances from the anchor.

    Returns, with a row for each block, its windows as a place; (document, start, end, seed) of all
    their bytes, where the seed tells blocks and cuts at a document's ends apart; and the digest
    of its core, the bytes that the block's windows have in common.
    """
    row, block = _counted_up((places[:, 3] - places[:, 2]) // width, (places[:, 3] - places[:, 1]) // width)
    doc, first, last, anchor, low, high = places[row].T
    right = anchor - block * width  # last window of the block
    left = right - width + 1
    start, end = np.maximum(left, low), np.minimum(right + WINDOW, high)
    seed = width << 40 | block << 20 | (start - left) << 10 | (right + WINDOW - end)
    cores = _digests(text, right, left + WINDOW, width << 20 | block)
    return np.c_[doc, np.maximum(first, left), np.minimum(last, right), anchor, low, high], np.c_[doc, start, end, seed], cores


def _refined(text: bytes, places: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """(strings, core digests) of the blocks of the first width that ``levels`` does not cover.

    For each width, ``levels`` has filters of the cores that are repeated and of those that stand
    in different surroundings. A block whose core occurs once has no repeated window. One with
    the same surroundings everywhere is compared as a whole: (document, start, end, seed). The
    others are cut finer, at last into single windows. With all widths covered, returns these
    strings and no cores. What is done with a window depends on its bytes alone, so equal windows
    always take the same way.
    """
    strings = []
    for level, width in enumerate(_BLOCKS):
        blocks, whole, cores = _cut(text, places, width)
        if level == len(levels):
            return whole, cores
        again, mixed = (holds(bits, cores[:, 1] & _SLOTS) for bits in levels[level])
        strings.append(whole[again & ~mixed])
        places = blocks[again & mixed]
    row, window = _counted_up(places[:, 1], places[:, 2])
    strings.append(np.c_[places[row, 0], window, window + WINDOW, np.zeros_like(window)])
    return np.concatenate(strings), np.empty((0, 2), np.int64)


def _batches(docs: DataFrame, schema: str, rows: Callable[[bytes, np.ndarray, np.ndarray, pa.Array], list[pa.Array]]) -> DataFrame:
    """What ``rows`` makes of (texts, their ends, places, ids), for the documents with candidates."""
    names = T.StructType.fromDDL(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text, ends = _joined(batch.column(1))
            places = _places(batch.column(2).to_pylist(), ends)
            yield pa.RecordBatch.from_arrays(rows(text, ends, places, batch.column(0)), names=names)

    return docs.mapInArrow(run, schema)


def _columns(rows: np.ndarray) -> list[pa.Array]:
    return [pa.array(np.ascontiguousarray(c)) for c in rows.T]


def _repeated_strings(docs: DataFrame) -> DataFrame:
    """(id, start, length) of strings of at least WINDOW bytes that occur more than once.

    Together they cover all bytes that some repeated window covers.
    """
    share = docs.sparkSession.sparkContext.broadcast
    docs, levels = _with_candidates(docs, share(_repeated_suffixes(docs, 1))), []
    slot = F.col("low").bitwiseAND(F.lit(_SLOTS)).alias("slot")

    def cores(text: bytes, ends: np.ndarray, places: np.ndarray, ids: pa.Array) -> list[pa.Array]:
        blocks, found = _refined(text, places, [x.value for x in levels])
        whole = [xxhash.xxh3_64_intdigest(text[start:end], seed) >> 1 for _, start, end, seed in blocks.tolist()]
        return [*_columns(found), pa.array(whole, pa.int64())]

    for _ in _BLOCKS:
        counted = _batches(docs, "high bigint, low bigint, whole bigint", cores).groupBy("high", "low")
        counted = counted.agg(F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("mixed"))
        counted = stored(counted.where("n > 1").select("low", "mixed"))
        levels.append(share(tuple(filter_bytes(slot_filter(x.select(slot))) for x in (counted, counted.where("mixed")))))

    def strings(text: bytes, ends: np.ndarray, places: np.ndarray, ids: pa.Array) -> list[pa.Array]:
        found, _ = _refined(text, places, [x.value for x in levels])
        doc, start, end, seed = found.T
        return [ids.take(pa.array(doc)), pa.array(start - np.r_[0, ends[:-1]][doc]), pa.array(end - start), *_columns(_digests(text, start, end, seed))]

    id_type = docs.schema[0].dataType.simpleString()
    found = stored(_batches(docs, f"id {id_type}, start bigint, length bigint, high bigint, low bigint", strings))
    repeated = stored(found.groupBy("high", "low").count().where("count > 1").drop("count"))
    found = may_hold(found, key_filter(repeated, "high", "low"), "high", "low", flag="maybe").where("maybe")
    return found.join(repeated, ["high", "low"]).select("id", "start", "length")


def joined_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows (start, end) of the ranges with those that touch or overlap joined."""
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate((starts + lengths)[order])
    new = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]])
    return np.stack([starts[new], np.r_[reach[new[1:] - 1], reach[-1:]]], 1)


def without_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (binary), ``n_bytes`` and ``removed_spans``.

    Removes every byte of the UTF-8 text that lies in a 400-byte string which also starts
    anywhere else, in the same text or another; all copies go, the first too. Spans are the
    maximal removed byte ranges of the original. NULL texts are empty. Ids have to be unique;
    rows with a NULL id are left whole. Input columns of the three names are replaced.
    """
    docs = docs.drop("kept", "n_bytes", "removed_spans")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    strings = _repeated_strings(texts).groupBy(F.col("id").alias(id_col)).agg(F.collect_set(F.struct("start", "length")).alias("_strings"))
    marked = attach(docs, strings, id_col)
    text_at, strings_at = marked.columns.index(text_col), marked.columns.index("_strings")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        kept, sizes, removed = as_bytes(batch.column(text_at)), [], []
        for k, found in enumerate(batch.column(strings_at)):
            text, spans = kept[k], np.empty((0, 2), np.int64)
            if found.is_valid:
                spans = joined_spans(*(found.values.field(i).to_numpy() for i in range(2)))
                cuts = zip([0, *spans[:, 1].tolist()], [*spans[:, 0].tolist(), None], strict=True)
                kept[k] = b"".join(text[a:b] for a, b in cuts)
            sizes.append(len(text))
            removed.append([{"first": a, "past_last": b} for a, b in spans.tolist()])
        kind = pa.list_(pa.struct([("first", pa.int64()), ("past_last", pa.int64())]))
        return [pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, kind)]

    return add_columns(marked, "kept binary, n_bytes bigint, removed_spans array<struct<first:bigint,past_last:bigint>>", compute).drop("_strings")
