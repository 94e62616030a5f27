"""Benchmark passages in documents, by Wu-Manber search over words.

Every window of consecutive words of a benchmark item is a test string. A shift table over
blocks of three words tells how far the search may move on without missing a test string;
where it says zero, the block's hash selects the strings that end so, and these are compared
word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import add_columns, as_bytes

#: Bytes that words are made of stay (letters in lower case); all others separate words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_TABLE_BITS = 18


def words(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_WORD_BYTES).split()


class _Windows:
    """Test strings of one length with their shift table and suffix buckets."""

    def __init__(self, strings: np.ndarray, numbers: np.ndarray) -> None:
        length = strings.shape[1]
        self.block = min(3, length)
        self.stride = length - self.block + 1
        self.shift = np.full(1 << _TABLE_BITS, self.stride, np.int64)
        for end in range(self.block - 1, length):
            np.minimum.at(self.shift, self._hash(strings.T, end), length - 1 - end)
        suffix = self._hash(strings.T, length - 1)
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.strings, self.numbers = suffix[order], strings[order], numbers[order]

    def _hash(self, ids: np.ndarray, end: np.ndarray | int) -> np.ndarray:
        """Table entry of the block of ``ids`` that ends at ``end``."""
        mixed = np.zeros(1, np.uint64)
        for k in range(self.block):
            mixed = (mixed + ids[end - k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return (mixed >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def ends(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(last word's position, test string's number) of all occurrences in ``ids``.

        The text is searched in stretches as long as the largest shift, all at once: a
        stretch is left as soon as a shift leads out of it, mostly at the first look.
        """
        length = self.strings.shape[1]
        at = np.arange(length - 1, len(ids), self.stride)
        until = np.minimum(at + self.stride, len(ids))
        while len(at):
            entry = self._hash(ids, at)
            shift = self.shift[entry]
            here, entry = at[shift == 0], entry[shift == 0]
            first, last = np.searchsorted(self.suffix, entry), np.searchsorted(self.suffix, entry, "right")
            while (open_ := first < last).any():  # one string of each bucket at a time
                here, first, last = here[open_], first[open_], last[open_]
                same = np.ones(len(here), bool)
                for k in range(length):
                    same &= ids[here - k] == self.strings[first, length - 1 - k]
                if same.any():
                    yield here[same], self.numbers[first[same]]
                first = first + 1
            at = at + np.maximum(shift, 1)
            at, until = at[at < until], until[at < until]


class PassageSearch:
    """Search for the word windows of (item id, text) pairs."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.window = window
        strings: dict[tuple[int, ...], set] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words((text or "").encode())]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                strings.setdefault(tuple(ids[at : at + window]), set()).add(item)
        self.items = [sorted(x - {None}) for x in strings.values()]
        by_length: dict[int, list[int]] = {}
        keys = list(strings)
        for n, key in enumerate(keys):
            by_length.setdefault(len(key), []).append(n)
        self.tables = [_Windows(np.array([keys[n] for n in numbers], np.int64), np.array(numbers)) for numbers in by_length.values()]

    def search(self, texts: list[bytes]) -> list[tuple[int, list[tuple[int, int]], list]]:
        """For each text: its number of words, the merged (first, past last) hit words, the items found."""
        get, ids, starts = self.vocabulary.get, [], []
        for text in texts:
            starts.append(len(ids))
            ids += [get(w, 0) for w in words(text)]
            ids.append(0)  # no test string holds 0, so none crosses a text's end
        starts.append(len(ids))
        array, bounds = np.array(ids, np.int64), np.array(starts)
        spans: list[set] = [set() for _ in texts]
        items: list[set] = [set() for _ in texts]
        for table in self.tables:
            length = table.strings.shape[1]
            for ends, numbers in table.ends(array):
                for end, number, doc in zip(ends.tolist(), numbers.tolist(), (np.searchsorted(bounds, ends, "right") - 1).tolist(), strict=True):
                    spans[doc].add((end - length + 1 - starts[doc], end + 1 - starts[doc]))
                    items[doc].update(self.items[number])
        return [(starts[k + 1] - starts[k] - 1, merged(spans[k]), sorted(items[k])) for k in range(len(texts))]


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans, sorted, with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _blocks(items: Iterator, max_chars: int) -> Iterator[list]:
    """The items in lists of about ``max_chars`` characters."""
    block, size = [], 0
    for item, text in items:
        block.append((item, text))
        size += len(text or "")
        if size >= max_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_passages(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    window: int = 10, block_chars: int = 20_000_000,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` and ``items`` of the benchmark.

    A test string is ``window`` consecutive words of an item, or all words of a shorter item.
    ``hit_spans`` are the merged word ranges (``first``, ``past_last``) that lie in an
    occurrence of one; ``items`` are the distinct ids whose strings occur. NULL texts have no
    words. Items that repeat an id count once; those with a NULL id mark hits but are not
    listed. Input columns of these names are replaced.

    The items are searched in blocks of about ``block_chars`` characters, one pass over the
    documents for each; a block is all that is broadcast.
    """
    spark = docs.sparkSession
    id_type = items.schema[item_col].dataType.simpleString()
    schema = f"n_words bigint, hit_spans array<struct<first:bigint,past_last:bigint>>, items array<{id_type}>"
    docs = docs.drop("n_words", "hit_spans", "items")
    columns = docs.columns
    at = columns.index(text_col)

    def scan(found: DataFrame, block: list) -> DataFrame:
        search = spark.sparkContext.broadcast(PassageSearch(block, window))
        before = [found.columns.index(c) for c in ("hit_spans", "items")] if "items" in found.columns else []

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            rows = search.value.search(as_bytes(batch.column(at)))
            counts, spans, ids = ([r[k] for r in rows] for k in range(3))
            if before:
                earlier = [batch.column(i).to_pylist() for i in before]
                spans = [merged([*s, *((e["first"], e["past_last"]) for e in old)]) for s, old in zip(spans, earlier[0], strict=True)]
                ids = [sorted({*i, *old}) for i, old in zip(ids, earlier[1], strict=True)]
            span_rows = [[{"first": a, "past_last": b} for a, b in s] for s in spans]
            span_type = pa.list_(pa.struct([("first", pa.int64()), ("past_last", pa.int64())]))
            kind = pa.string() if id_type == "string" else pa.int32() if id_type == "int" else pa.int64()
            return [pa.array(counts, pa.int64()), pa.array(span_rows, span_type), pa.array(ids, pa.list_(kind))]

        if not before:
            return add_columns(found, schema, compute)
        renamed = add_columns(found, schema.replace("n_words", "_n").replace("hit_spans", "_spans").replace("items", "_items"), compute)
        return renamed.select(*columns, F.col("_n").alias("n_words"), F.col("_spans").alias("hit_spans"), F.col("_items").alias("items"))

    blocks = _blocks(items.select(item_col, item_text_col).toLocalIterator(), block_chars)
    found = reduce(scan, blocks, docs)
    return found if found is not docs else scan(docs, [])
