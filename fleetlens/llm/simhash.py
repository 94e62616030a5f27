"""Near copies by SimHash fingerprints at a small bit distance.

Fingerprints are compared through segment popcounts. A 64-bit fingerprint is cut into
blocks so that two fingerprints within the distance have one block at most one bit apart.
A block is embedded as the bit counts of its two-bit segments; the Manhattan distance of
two embeddings never exceeds the bit distance, so only blocks in the same or a
neighbouring grid cell can be that close. Fingerprints that share a cell are then
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.tables import add_columns, as_bytes, stored

SEED = 42
_CHUNK = 1 << 16  # shingles whose bits are counted at once


def simhash(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; 0 without words.

    ASCII letters are lower-cased, words are split at ASCII white space. A bit is 1 if it
    is set in more than half of the XXH64 hashes of the word shingles, repeats included.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    starts = ends - sizes + 1
    k = min(shingle_words, len(words))
    n = len(words) - k + 1
    spans = zip(starts[:n].tolist(), ends[k - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, n).astype(">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        ones += np.unpackbits(hashes[at : at + _CHUNK].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with bigint column ``fingerprint``; NULL texts count as empty."""
    at = docs.drop("fingerprint").columns.index(text_col)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([simhash(t, shingle_words) for t in as_bytes(batch.column(at))], pa.int64())]

    return add_columns(docs, "fingerprint bigint", compute)


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of blocks, all of even width, of which one differs in at most one bit."""
    n = max_bits // 2 + 1
    cuts = [round(32 * i / n) * 2 for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _cells(prints: DataFrame, max_bits: int) -> DataFrame:
    """(block, cell, fp) rows such that fingerprints within the distance meet in a cell.

    Embeddings one apart have bit totals of different parity, so it is enough that blocks
    with an even total stand in their own cell and the others in all neighbouring cells.
    """
    tables = []
    for i, (first, width) in enumerate(_blocks(max_bits)):
        low = F.lit(0x5555555555555555 & ((1 << width) - 1))
        bits = F.shiftrightunsigned("fp", first)
        counts = bits.bitwiseAND(low) + F.shiftrightunsigned(bits, 1).bitwiseAND(low)
        own = F.col("own")

        def field(at: int, own: Column = own) -> Column:
            return F.shiftright(own, at).bitwiseAND(F.lit(3))

        near = [F.when(field(s) < 2, own + F.lit(1 << s)) for s in range(0, width, 2)]
        near += [F.when(field(s) > 0, own - F.lit(1 << s)) for s in range(0, width, 2)]
        odd = F.bit_count(bits.bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))) % 2 == 1
        cells = F.when(odd, F.array_compact(F.array(*near))).otherwise(F.array(own))
        rows = prints.select("fp", counts.alias("own"))
        tables.append(rows.select(F.lit(i).alias("block"), F.explode(cells).alias("cell"), "fp"))
    out = tables[0]
    for t in tables[1:]:
        out = out.union(t)
    return out


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits


def _forest(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one cell as all pairs within the distance would."""
    links, rest = [], fps
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            here = reached.pop()
            close = _near(rest, here, max_bits)
            if close.any():
                found = rest[close]
                links += [(int(here), int(f)) for f in found]
                reached += list(found)
                rest = rest[~close]
    return links


def _links(cells: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) within each cell; cells are rows of bounded number and sorted by cell."""

    def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Arrays (cell key, fingerprint) that never cut a cell."""
        keys, fps = np.empty((0, 2), np.int64), np.empty(0, np.int64)
        for batch in batches:
            block, cell, fp = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
            keys, fps = np.concatenate([keys, np.stack([block, cell], 1)]), np.concatenate([fps, fp])
            cut = int(np.flatnonzero((keys != keys[-1]).any(1))[-1]) + 1 if (keys[0] != keys[-1]).any() else 0
            if cut:
                yield keys[:cut], fps[:cut]
                keys, fps = keys[cut:], fps[cut:]
        if len(fps):
            yield keys, fps

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, fps in whole_cells(batches):
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
            sizes = np.diff(np.r_[starts, len(fps)])
            links = []
            pairs = starts[sizes == 2]
            pairs = pairs[_near(fps[pairs], fps[pairs + 1], max_bits)]
            links += list(zip(fps[pairs].tolist(), fps[pairs + 1].tolist(), strict=True))
            for at, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                links += _forest(fps[at : at + n], max_bits)
            if links:
                a, b = np.array(links, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])

    return cells.mapInArrow(run, "a bigint, b bigint")


def _ball_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) for fingerprints of overfull cells, through the values between them.

    Two fingerprints within the distance have a value halfway: at most max_bits // 2 bits
    from one and the rest from the other. Every fingerprint is dealt to all values that near,
    and each value links all it meets to the lowest fingerprint on its near side. The work
    per fingerprint is fixed, however many lie close together.
    """
    near = max_bits // 2
    masks = np.array([sum(1 << i for i in c) for r in range(max_bits - near + 1) for c in combinations(range(64), r)], np.uint64)
    is_near = np.bitwise_count(masks) <= near

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for at in range(0, len(fps), 500):
                some = fps[at : at + 500]
                values = (some.view(np.uint64)[:, None] ^ masks[None, :]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.ravel()), pa.array(np.repeat(some, len(masks))), pa.array(np.tile(is_near, len(some)))], names=["value", "fp", "near"]
                )

    dealt = prints.select("fp").mapInArrow(run, "value bigint, fp bigint, near boolean")
    hubs = stored(dealt.where("near").groupBy("value").agg(F.min("fp").alias("b")))
    return dealt.join(hubs, "value").where("fp != b").select(F.col("fp").alias("a"), "b")


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3, max_cell: int = 4096
) -> DataFrame:
    """(id, fingerprint, component_id) for every document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits (0 to 5);
    ``component_id`` is the smallest id that links reach, the document's own included. Texts
    without words have fingerprint 0 and are linked like any other. Repeated ids are separate
    rows of the same component only if their texts are. NULL ids are ignored when the smallest
    is taken. Cells with more than ``max_cell`` fingerprints take another, equally exact way.
    An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs.select(id_col, text_col), text_col, shingle_words).drop(text_col))
    prints = stored(marked.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(id_col).alias("first_id")))
    cells = _cells(prints.select("fp"), max_bits)
    full = stored(cells.groupBy("block", "cell").count().where(F.col("count") > max_cell).drop("count"))
    over = not full.isEmpty()
    usual = cells.join(full, ["block", "cell"], "left_anti") if over else cells
    links = _links(usual.repartition("block", "cell").sortWithinPartitions("block", "cell"), max_bits)
    if over:
        links = links.union(_ball_links(cells.join(full, ["block", "cell"], "left_semi").select("fp").distinct(), max_bits))
    roots = stored(connected_components(links))
    members = prints.join(roots, prints.fp == roots.node, "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    members = stored(members)
    heads = stored(members.groupBy("root").agg(F.min("first_id").alias("component_id")))
    classes = stored(members.join(heads, "root").select(F.col("fp").alias("fingerprint"), "component_id"))
    return marked.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")
