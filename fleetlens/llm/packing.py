"""Packing of token pieces into sequences of fixed capacity.

Pieces are packed by length alone, so the plan needs only the histogram of lengths,
whose size the capacity bounds. Patterns of a few lengths that fill a sequence exactly
are fitted to the histogram by non-negative least squares, their repeat counts are
rounded down, and what is left is packed by largest fit, again with repeats. Every piece
then looks up its place by its length and its number among the pieces of that length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.tables import small_batches, stored
from fleetlens.llm.tokens import encoder

_RANKS = 1 << 42  # pieces of one length that the place lookup can number


_Batches = Iterator[pa.RecordBatch]
_PIECE = "piece int, start bigint, length bigint, ids binary"


def _cutting(tokenizer: str, end_id: int, max_tokens: int, names: list[str]) -> Callable[[_Batches], _Batches]:
    """From batches of (id, text) to batches of pieces."""
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            rows, piece, start, ids = [], [], [], []
            for row, found in enumerate(encoder(tokenizer).encode(texts)):
                found += end
                for k, at in enumerate(range(0, len(found), 4 * max_tokens)):
                    rows.append(row)
                    piece.append(k)
                    start.append(at // 4)
                    ids.append(found[at : at + 4 * max_tokens])
            columns = [
                batch.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def token_pieces(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0, max_tokens: int = 2048
) -> DataFrame:
    """(id, piece, start, length, ids): each text's ids, then ``end_id``, cut every ``max_tokens``.

    ``ids`` holds little-endian unsigned 32-bit ids. NULL and empty texts give one piece with
    the end id alone.
    """
    schema = T.StructType([docs.schema[id_col], *T.StructType.fromDDL(_PIECE).fields])
    return docs.select(id_col, text_col).mapInArrow(_cutting(tokenizer, end_id, max_tokens, schema.names), schema)


def _patterns(counts: np.ndarray, capacity: int, splits: int = 8) -> np.ndarray:
    """Rows of up to three lengths (0: none) that occur and sum to the capacity."""
    present = counts > 0
    first = np.flatnonzero(present[:capacity])
    found = [np.stack([first, capacity - first, 0 * first], 1)]
    for k in range(splits):
        room = capacity - first
        second = (room * (0.5 + (k + 0.5) / (2 * splits))).astype(np.int64)
        found.append(np.stack([first, second, room - second], 1))
    rows = np.sort(np.concatenate(found), 1)
    rows = rows[(present[rows] | (rows == 0)).all(1) & (rows[:, 1] > 0)]
    return np.unique(rows, axis=0)


def _fitted(patterns: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Repeats x >= 0 of the patterns that bring their use of each length nearest to the counts.

    Multiplicative updates for least squares keep x non-negative and lower the squared error.
    """
    used = patterns > 0
    wanted = (counts[patterns] * used).sum(1)
    x = np.full(len(patterns), counts.sum() / (3 * max(1, len(patterns))))
    for _ in range(steps):
        fit = np.bincount(patterns.ravel(), np.repeat(x, 3), len(counts))
        x *= wanted / np.maximum((fit[patterns] * used).sum(1), 1e-9)
    return x


def _largest_fit(counts: np.ndarray, capacity: int) -> Iterator[tuple[list[tuple[int, int]], int]]:
    """(lengths with their number, repeats) that pack all counts, longest pieces first."""
    present = np.flatnonzero(counts).tolist()
    while present:
        chosen, room, at = [], capacity, len(present)
        while room and (at := bisect_right(present, room, 0, at)):
            at -= 1
            length = present[at]
            n = min(room // length, int(counts[length]))
            chosen.append((length, n))
            room -= n * length
        repeats = min(int(counts[length]) // n for length, n in chosen)
        for length, n in chosen:
            counts[length] -= n * repeats
            if not counts[length]:
                present.remove(length)
        yield chosen, repeats


def sequence_plan(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Places for ``counts[n]`` pieces of each length n, as rows of five numbers.

    (length and first number, pieces of that length in a sequence, first sequence, offset,
    first number) for every run of equal sequences, sorted. Its size depends on the
    capacity, not on the number of pieces.
    """
    left = counts.astype(np.int64).copy()
    runs: list[tuple[list[tuple[int, int]], int]] = []
    patterns = _patterns(left, capacity)
    if len(patterns):
        repeats = np.floor(_fitted(patterns, left.astype(float))).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable").tolist():
            lengths, n = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
            times = int(min(repeats[k], (left[lengths] // n).min()))
            if times > 0:
                left[lengths] -= n * times
                runs.append((list(zip(lengths.tolist(), n.tolist(), strict=True)), times))
    runs += _largest_fit(left, capacity)

    numbered, sequence, plan = np.zeros(len(counts), np.int64), 0, []
    for chosen, repeats in runs:
        offset = 0
        for length, n in chosen:
            plan.append((length * _RANKS + numbered[length], n, sequence, offset, numbered[length]))
            numbered[length] += n * repeats
            offset += n * length
        sequence += repeats
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


_NUMBER = "_task int, _nth bigint"


def _numbering(at: int, capacity: int, names: list[str]) -> Callable[[_Batches], _Batches]:
    """Adds the task that writes a row and the row's number there among those of its length (column ``at``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column(at).to_numpy(zero_copy_only=False)
            if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
                raise ValueError(f"pieces must have 1 to {capacity} tokens")
            order = np.argsort(lengths, kind="stable")
            ranked = lengths[order]
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(ranked)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(lengths, minlength=capacity + 1)
            columns = [*batch.columns, pa.array(np.full(len(nth), task, np.int32)), pa.array(nth)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed into few sequences of ``capacity`` tokens.

    Every piece gets a place of its own, repeated rows too; a sequence's pieces follow one
    another from offset 0 without gaps. Lengths must lie between 1 and the capacity. An empty
    table gives an empty result. Input columns of the two names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = T.StructType([*pieces.schema.fields, *T.StructType.fromDDL(_NUMBER).fields])
    numbered = pieces.mapInArrow(_numbering(pieces.columns.index(length_col), capacity, schema.names), schema)
    return _placed(stored(numbered), length_col, capacity)


def pack_texts(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0, capacity: int = 2048,
    ids: Column | None = None,
) -> DataFrame:
    """The token pieces of all texts (see :func:`token_pieces`), packed (see :func:`pack`).

    The function that makes the pieces also numbers them, so each core runs one Python process.
    ``ids`` may replace the column of that name by something smaller, such as a digest.
    """
    schema = T.StructType([docs.schema[id_col], *T.StructType.fromDDL(f"{_PIECE}, {_NUMBER}").fields])
    cut = _cutting(tokenizer, end_id, capacity, schema.names[:-2])
    number = _numbering(3, capacity, schema.names)
    pieces = docs.select(id_col, text_col).mapInArrow(lambda batches: number(cut(batches)), schema)
    return _placed(stored(pieces if ids is None else pieces.withColumn("ids", ids)), "length", capacity)


def _placed(pieces: DataFrame, length_col: str, capacity: int) -> DataFrame:
    """Numbered and stored pieces with their places."""
    tasks = pieces.groupBy("_task", length_col).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(length_col).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = stored(tasks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in tasks.groupBy(length_col).agg(F.sum("_n")).collect():
        counts[length] = n
    plan = pieces.sparkSession.sparkContext.broadcast(sequence_plan(counts, capacity))
    ranked = pieces.join(tasks.drop("_n"), ["_task", length_col]).withColumn("_rank", F.col("_nth") + F.col("_before"))
    ranked = ranked.select(*[c for c in pieces.columns if c not in ("_task", "_nth")], "_rank")
    at, last = ranked.columns.index(length_col), len(ranked.columns) - 1
    schema = T.StructType([*ranked.schema.fields[:-1], *T.StructType.fromDDL("sequence_id bigint, offset bigint").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (at, last))
            run_of = plan.value[np.searchsorted(plan.value[:, 0], length * _RANKS + rank, "right") - 1]
            nth = rank - run_of[:, 4]
            sequence, offset = run_of[:, 2] + nth // run_of[:, 1], run_of[:, 3] + nth % run_of[:, 1] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names=schema.names)

    return ranked.mapInArrow(run, schema)
