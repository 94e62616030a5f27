"""Passages that repeat across documents, found by hashing lines, sentences and runs of words.

Texts are cut into units at line and sentence ends. Shared passages that start, end or differ
inside a sentence are found by windows of some words: each window is looked up by its anchor,
the word group in it with the smallest hash, so that only windows around repeated anchors have
to be compared. Of equal units and windows the earliest occurrence, by document id and offset,
is kept. The others are removed where they form a run of some length, so a shared passage goes
and a common short sentence stays.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.repeated_bytes import joined_spans
from fleetlens.llm.tables import FILTER_BITS, add_columns, attach, filter_bytes, holds, slot_filter, small_batches, stored

_WORD = re.compile(r"[^\s.!?]+[.!?]*|[.!?]+")
_SPACE, _LINE_END, _MARK = 1, 2, 3
_KINDS = np.array([_LINE_END if c == 10 else _MARK if chr(c) in ".!?" else int(chr(c).isspace()) for c in range(0x3002)], np.uint8)
_SLOTS = (1 << FILTER_BITS) - 1
_SPANS = "array<struct<first:int,past_last:int>>"


def _kinds(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The kind of each character, and the offsets at which the matches of ``_WORD`` start."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _KINDS[np.minimum(chars, len(_KINDS) - 1)]
    before = np.r_[np.uint8(_SPACE), kinds[:-1]]
    spaced = (before == _SPACE) | (before == _LINE_END)
    return kinds, np.flatnonzero(((kinds == 0) & (before != 0)) | ((kinds == _MARK) & spaced))


class _Words:
    """The words of some texts: ``hashes`` that ignore case, and the text each is in (``doc``)."""

    def __init__(self, texts: list[str | None]) -> None:
        joined = "\n".join(t or "" for t in texts)
        self.kinds, self.starts = _kinds(joined)
        found = map(xxhash.xxh3_64_intdigest, _WORD.findall(joined.lower()))
        self.hashes = np.fromiter(found, np.uint64, len(self.starts))
        ends = np.cumsum([len(t or "") + 1 for t in texts])
        self.doc = np.searchsorted(ends, self.starts, "right")
        self.first = np.searchsorted(self.doc, np.arange(len(texts)))

    def units(self, min_words: int = 4) -> np.ndarray:
        """Rows (first, past last word) of sentences; shorter ones are joined to the next in their line."""
        if not len(self.starts):
            return np.empty((0, 2), np.int64)
        following = self.starts[1:]
        last = np.r_[self.doc[1:] != self.doc[:-1], True]
        closed = np.logical_or.reduceat(self.kinds >= _LINE_END, self.starts)
        closed &= np.r_[self.kinds[following] != _MARK, True]
        line = np.r_[self.kinds[following - 1] == _LINE_END, True] & closed
        ends = np.flatnonzero(closed | last)
        out, start = [], 0
        for end, whole in zip((ends + 1).tolist(), (line | last)[ends].tolist(), strict=True):
            if whole or end - start >= min_words:
                out.append((start, end))
                start = end
        return np.array(out, np.int64)

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first window, last window, hash) of each anchor; windows go by their first word."""
        size = max(1, window // 3)
        windows = np.flatnonzero(self.doc[window - 1 :] == self.doc[: max(0, len(self.doc) - window + 1)])
        if not len(windows):
            return (np.empty(0, np.int64),) * 3
        n = len(self.hashes) - size + 1
        groups = self.hashes[:n].copy()
        for k in range(1, size):
            groups *= np.uint64(0x9E3779B97F4A7C15)
            groups += self.hashes[k : k + n]
        groups ^= groups >> np.uint64(32)
        groups *= np.uint64(0xD6E8FEB86659FD93)
        groups ^= groups >> np.uint64(32)
        lowest = np.lib.stride_tricks.sliding_window_view(groups, window - size + 1).argmin(1)
        at = windows + lowest[windows]
        new = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        return windows[new], windows[np.r_[new[1:], len(at)] - 1], groups[at[new]].view(np.int64)


def _batches(docs: DataFrame, schema: T.StructType, rows: Callable[[_Words, pa.Array], list[pa.Array]]) -> DataFrame:
    """What ``rows`` makes of the words and ids of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 100):
            yield pa.RecordBatch.from_arrays(rows(_Words(batch.column(1).to_pylist()), batch.column(0)), names=schema.names)

    return docs.mapInArrow(run, schema)


def _repeated_anchors(docs: DataFrame, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Filters over the anchors that occur more than once, and those of them whose windows differ."""

    def rows(words: _Words, ids: pa.Array) -> list[pa.Array]:
        first, last, anchor = words.anchors(window)
        data = words.hashes.tobytes()
        whole = [xxhash.xxh3_64_intdigest(data[8 * a : 8 * b]) >> 1 for a, b in zip(first.tolist(), (last + window).tolist(), strict=True)]
        return [pa.array(anchor), pa.array(whole, pa.int64())]

    found = _batches(docs, T.StructType.fromDDL("anchor bigint, whole bigint"), rows).groupBy("anchor")
    found = found.agg(F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("mixed"))
    found = stored(found.where("n > 1").select(F.col("anchor").bitwiseAND(F.lit(_SLOTS)).alias("slot"), "mixed"))
    return filter_bytes(slot_filter(found.select("slot"))), filter_bytes(slot_filter(found.where("mixed").select("slot")))


def _passages(docs: DataFrame, window: int, anchors: tuple[np.ndarray, np.ndarray], seen: np.ndarray | None) -> DataFrame:
    """(id, first, words, high, low) of all units and of the windows at repeated anchors.

    Windows of an anchor that has the same ones everywhere go as one. With ``seen``, only rows
    whose digest may be in it are returned.
    """
    schema = T.StructType([docs.schema[0], *T.StructType.fromDDL("first int, words int, high bigint, low bigint").fields])
    known = docs.sparkSession.sparkContext.broadcast((*anchors, seen))

    def rows(words: _Words, ids: pa.Array) -> list[pa.Array]:
        repeated, mixed, seen = known.value
        first, last, anchor = words.anchors(window)
        again, single = holds(repeated, anchor & _SLOTS), holds(mixed, anchor & _SLOTS)
        whole, single = again & ~single, again & single
        sizes = (last - first + 1)[single]
        each = np.arange(sizes.sum()) + np.repeat(first[single] - np.cumsum(sizes) + sizes, sizes)
        spans = np.concatenate([words.units(), np.c_[first, last + window][whole], np.c_[each, each + window]])
        data = words.hashes.tobytes()
        digests = b"".join([xxhash.xxh3_128_digest(data[8 * a : 8 * b]) for a, b in spans.tolist()])
        keys = np.frombuffer(digests, "<i8").reshape(-1, 2)
        if seen is not None:
            picked = holds(seen, keys[:, 1] & _SLOTS)
            spans, keys = spans[picked], keys[picked]
        doc = words.doc[spans[:, 0]]
        places = np.stack([spans[:, 0] - words.first[doc], spans[:, 1] - spans[:, 0]]).astype(np.int32)
        return [ids.take(pa.array(doc)), *(pa.array(np.ascontiguousarray(c)) for c in (*places, *keys.T))]

    return _batches(docs, schema, rows)


def _removed(text: str, spans: list[dict], min_words: int) -> list[tuple[int, int]]:
    """Character ranges of the spans of words, joined where they touch, that have ``min_words`` together."""
    runs = joined_spans(*(np.array([s[c] for s in spans], np.int64) for c in ("first", "words")))
    runs = runs[runs[:, 1] - runs[:, 0] >= min_words]
    starts = np.r_[0, _kinds(text)[1][1:], len(text)]
    return list(map(tuple, starts[runs].tolist()))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 25) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and ``removed_spans``.

    The spans are character ranges of the original text. They cover every run of ``min_words``
    words whose earliest occurrence is elsewhere and does not overlap it, and lines and sentences
    whose earliest occurrence is elsewhere where they have that length together with what is
    removed beside them. Case and white space do not count. NULL texts stay NULL and have none.
    Ids have to be unique; rows with a NULL id are left as they are. An input column named
    ``removed_spans`` is replaced.
    """
    docs = docs.drop("removed_spans")
    texts = docs.select(id_col, text_col).where(F.col(id_col).isNotNull())
    anchors = _repeated_anchors(texts, min_words)
    place = F.struct(F.col(id_col).alias("id"), "first")
    groups = _passages(texts, min_words, anchors, None).groupBy("high", "low").agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n"))
    groups = stored(groups.where("n > 1").drop("n"))
    seen = filter_bytes(slot_filter(groups.select(F.col("low").bitwiseAND(F.lit(_SLOTS)).alias("slot"))))
    apart = F.col("first") - F.col("earliest.first") >= F.least("words", F.lit(min_words))
    later = _passages(texts, min_words, anchors, seen).join(groups, ["high", "low"]).where((F.col(id_col) != F.col("earliest.id")) | apart)
    spans = later.groupBy(id_col).agg(F.collect_list(F.struct("first", "words")).alias("_spans"))
    marked = attach(docs, spans, id_col)
    at, spans_at = marked.columns.index(text_col), marked.columns.index("_spans")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, removed = batch.column(at).to_pylist(), []
        for k, found in enumerate(batch.column(spans_at).to_pylist()):
            spans = _removed(texts[k], found, min_words) if found else []
            if spans:
                ends = [0, *(b for _, b in spans)]
                texts[k] = "".join(texts[k][a:b] for a, b in zip(ends, [*(a for a, _ in spans), None], strict=True))
            removed.append([{"first": a, "past_last": b} for a, b in spans])
        kind = pa.list_(pa.struct([("first", pa.int32()), ("past_last", pa.int32())]))
        return [pa.array(texts, pa.string()), pa.array(removed, kind)]

    cut = add_columns(marked, f"_text string, removed_spans {_SPANS}", compute)
    return cut.select(*[F.col("_text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns], "removed_spans")
