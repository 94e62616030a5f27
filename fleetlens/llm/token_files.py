"""Files of token ids as canonical Huffman codes.

One code, of limited length, is made from the counts of ids over the whole corpus. A file
starts with the code's lengths and goes on with blocks of whole documents. Within a block
the bit offset of every 512th id of a document is kept, and decoding runs from all these
checkpoints side by side through a lookup table.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.files import create, open_file
from fleetlens.llm.tables import as_bytes, shared_folder, small_batches, stored
from fleetlens.llm.tokens import encoder

LIMIT = 18  # longest code in bits; enough for 2**18 different ids
STRIDE = 512  # ids between checkpoints
_MAGIC = b"TOKH1\0"
_BLOCK = "<IQQ"  # documents, ids, ids of earlier blocks in the file
_INDEX = "part int, file string, head int, offset bigint, length bigint, n_ids bigint"


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``limit`` bits, by package-merge; 0 for absent ids."""
    present = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(present) < 2:
        lengths[present] = 1
        return lengths
    order = present[np.argsort(counts[present], kind="stable")]
    weights, packages, levels = counts[order].astype(np.int64), np.empty(0, np.int64), []
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(order))
        packages = merged[rank][: len(rank) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(order) - 2
    for is_id in reversed(levels):
        ids = int(is_id[:take].sum())
        lengths[order[:ids]] += 1
        take = 2 * (take - ids)
    return lengths


def canonical(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(codes by id, ids by the first LIMIT bits of a text): shorter codes first, then lower ids."""
    ids = np.flatnonzero(lengths)
    ids = ids[np.lexsort((ids, lengths[ids]))]
    width = 1 << (LIMIT - lengths[ids].astype(np.int64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[ids] = (np.cumsum(width) - width) >> (LIMIT - lengths[ids].astype(np.int64))
    table = np.zeros(1 << LIMIT, np.uint32)
    table[: width.sum()] = np.repeat(ids, width)
    return codes, table


def packed_bits(ids: np.ndarray, counts: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
    """For documents of ``counts`` ids each: their bits, from a whole byte on, and checkpoints."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    firsts = np.cumsum(counts) - counts
    before = (ends - size)[firsts]
    bits = np.add.reduceat(size, firsts)
    whole = (bits + 7) // 8
    starts = (np.cumsum(whole) - whole) * 8
    at = ends - size + np.repeat(starts - before, counts)
    value = codes[ids] << (64 - size - (at & 31)).astype(np.uint64)
    n = int(whole.sum()) // 4 + 3
    words = np.bincount(at >> 5, (value >> np.uint64(32)).astype(float), n) + np.bincount((at >> 5) + 1, (value & np.uint64(0xFFFFFFFF)).astype(float), n)
    data = words.astype(">u4").tobytes()
    cuts = zip((starts // 8).tolist(), whole.tolist(), strict=True)
    marks = [(at[f : f + c : STRIDE] - s).astype("<u4") for f, c, s in zip(firsts.tolist(), counts.tolist(), starts.tolist(), strict=True)]
    return [data[a : a + b] for a, b in cuts], marks


def unpacked_ids(data: bytes, starts: np.ndarray, counts: np.ndarray, lengths: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The ids of runs that start at the given bits, one run after the other."""
    raw = np.frombuffer(data + b"\0\0\0\0", np.uint8).astype(np.uint32)
    window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    order = np.argsort(-counts, kind="stable")
    at, to = starts[order], (np.cumsum(counts) - counts)[order]
    active = np.searchsorted(-counts[order], -np.arange(int(counts.max(initial=0))), "left")
    out = np.empty(int(counts.sum()), np.uint32)
    for step, n in enumerate(active.tolist()):
        here = at[:n]
        found = table[(window[here >> 3] << (here & 7).astype(np.uint32)) >> np.uint32(32 - LIMIT)]
        out[to[:n] + step] = found
        at[:n] += lengths[found]
    return out


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2, block_ids: int = 1 << 20
) -> tuple[str, DataFrame]:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of document id.

    Returns the folder and an index of blocks. NULL and empty texts have the end id alone.
    Document ids are integers; equal ids stand side by side. A NULL id is an error.
    """
    folder = folder or shared_folder(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = encoder(tokenizer).encode([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x + end for x in found], pa.binary())], names=["doc", "ids"])

    ids = stored(docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(encode, "doc bigint, ids binary"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in small_batches(batches):
            new = np.bincount(np.frombuffer(b"".join(as_bytes(batch.column(0))), "<u4"))
            total, new = (np.pad(x, (0, max(len(total), len(new)) - len(x))) for x in (total, new))
            total = total + new
        present = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(total[present])], names=["id", "n"])

    rows = ids.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(max((r[0] for r in rows), default=0) + 1, np.int64)
    counts[[r[0] for r in rows]] = [r[1] for r in rows]
    lengths = code_lengths(counts)
    # Files of about equally many documents: at least a block each, at most 64 blocks.
    n_blocks, n_tasks = int(counts.sum()) // block_ids + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_files = max(min(n_tasks, n_blocks), n_blocks // 64)
    cuts = ids.agg(F.percentile_approx("doc", [k / n_files for k in range(1, n_files)], 10 * n_files)).first()[0] if n_files > 1 else None
    code = docs.sparkSession.sparkContext.broadcast((lengths, canonical(lengths)[0], np.array(cuts or [], np.int64)))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, codes, cuts = code.value
        for batch in small_batches(batches, 500):
            texts = as_bytes(batch.column(1))
            n = np.array([len(t) // 4 for t in texts])
            bits, marks = packed_bits(np.frombuffer(b"".join(texts), "<u4"), n, codes, lengths)
            file = np.searchsorted(cuts, batch.column(0).to_numpy(zero_copy_only=False)).astype(np.int32)
            columns = [batch.column(0), pa.array(n), pa.array(bits, pa.binary()), pa.array([m.tobytes() for m in marks], pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(file)], names=["doc", "n", "bits", "marks", "file"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, stream = create(folder, ".tokens")
        book = zlib.compress(code.value[0].tobytes())
        head = _MAGIC + struct.pack("<I", len(book)) + book
        places, at, before = [], len(head), 0
        with stream:
            stream.write(head)
            for docs_, n, bits, marks in _blocks(batches, block_ids):
                size = [len(b) for b in bits]
                body = struct.pack(_BLOCK, len(n), sum(n), before) + np.array(docs_, "<i8").tobytes() + np.array([n, size], "<u8").tobytes()
                body += b"".join(marks) + b"".join(bits)
                stream.write(body)
                places.append((at, len(body), sum(n)))
                at, before = at + len(body), before + sum(n)
        if places:
            part = TaskContext.get().partitionId()
            offset, length, total = zip(*places, strict=True)
            columns = [[part] * len(places), [name] * len(places), [len(head)] * len(places), offset, length, total]
            kinds = [pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    names = T.StructType.fromDDL(_INDEX).names
    short = ids.mapInArrow(shorten, "doc bigint, n bigint, bits binary, marks binary, file int")
    # Given file numbers need no sample of the rows, which would shorten all ids twice.
    files = short.repartitionById(n_files, F.col("file")).drop("file").sortWithinPartitions("doc")
    return folder, stored(files.mapInArrow(write, _INDEX))


def _blocks(batches: Iterator[pa.RecordBatch], block_ids: int) -> Iterator[tuple[list, ...]]:
    """The columns of consecutive documents with about ``block_ids`` ids together."""
    block: tuple[list, ...] = ([], [], [], [])
    for batch in small_batches(batches, 200):
        for column, new in zip(block, batch.columns, strict=True):
            column += new.to_pylist()
        if sum(block[1]) >= block_ids:
            yield block
            block = ([], [], [], [])
    if block[0]:
        yield block


@lru_cache(maxsize=2)
def _code(head: bytes) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.frombuffer(zlib.decompress(head[len(_MAGIC) + 4 :]), np.uint8)
    return lengths, canonical(lengths)[1]


def read_token_files(folder: str, index: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the indexed blocks.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian unsigned
    32-bit ids. Blocks are decoded independently of each other.
    """
    totals = sorted((r[0], r[1]) for r in index.groupBy("part").agg(F.sum("n_ids")).collect())  # one for each file
    starts, before = {}, 0
    for part, n in totals:
        starts[part], before = before, before + n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, name, head, offset, length, _ in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with open_file(folder, name) as file:
                    lengths, table = _code(file.read(head))
                    file.seek(offset)
                    body = file.read(length)
                n_docs, n_ids, earlier = struct.unpack_from(_BLOCK, body)
                at = struct.calcsize(_BLOCK)
                docs = np.frombuffer(body, "<i8", n_docs, at)
                n, size = np.frombuffer(body, "<u8", 2 * n_docs, at + 8 * n_docs).reshape(2, -1).astype(np.int64)
                at += 24 * n_docs
                runs = (n + STRIDE - 1) // STRIDE
                marks = np.frombuffer(body, "<u4", int(runs.sum()), at).astype(np.int64)
                counts = np.full(len(marks), STRIDE)
                counts[np.cumsum(runs) - 1] = n - (runs - 1) * STRIDE
                marks += np.repeat((np.cumsum(size) - size) * 8, runs)
                ids = unpacked_ids(body[at + 4 * len(marks) :], marks, counts, lengths, table).astype("<u4").tobytes()
                ends = np.cumsum(n)
                texts = [ids[4 * a : 4 * b] for a, b in zip((ends - n).tolist(), ends.tolist(), strict=True)]
                columns = [pa.array(docs), pa.array(ends - n + earlier + starts[part]), pa.array(n), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    return index.repartition("file", "offset").mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
