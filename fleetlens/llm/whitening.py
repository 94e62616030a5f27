"""Whitening of embeddings: uncorrelated components of unit variance.

Tasks add up their share of the centred covariance; only that matrix, whose size is the
square of the vectors' length, reaches the Spark driver, which finds its leading eigenvectors.
These are broadcast, and every vector is projected on them.

Entries are taken as whole numbers, ``floor(scale * entry) + offset``, so that counts, sums
and deviations are exact and do not depend on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.eigen import leading_eigenpairs
from fleetlens.llm.tables import add_columns, small_batches, stored

_LARGEST = 2**52  # whole numbers beyond this are taken as this
_LOW_BITS = 26
_CELLS = 1 << 21  # entries of a slice that a task holds as numbers
#: Components with a smaller share of the largest variance are rounding errors.
_LEAST_SHARE = 1e-12


def _rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    return small_batches(batches, max(1, _CELLS // width))


def _whole(column: pa.Array, length: int, scale: float, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """(usable rows, their whole numbers): of the right length, without missing or non-finite entries."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), length), False)
    entries = pc.list_flatten(column.filter(fits)).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
    finite = np.isfinite(entries).all(1)
    usable = fits.to_numpy(zero_copy_only=False).copy()
    usable[usable] = finite
    return usable, np.clip(np.floor(scale * entries[finite]), -_LARGEST, _LARGEST).astype(np.int64) + offset


def _total(df: DataFrame, shape: tuple[int, int], dtype: type, share: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``share`` over all batches of ``df``.

    Each task adds up its own batches. Rows of these sums are dealt out by their number and
    added by other tasks, so the Spark driver gets one matrix, however many tasks there are.
    """
    schema = "part int, sums binary"

    def packed(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["part", "sums"]
        )

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in _rows(batches, shape[1]):
            total += share(batch)
        if total.any():
            yield from packed(dict(enumerate(total)))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[part] = np.frombuffer(values, dtype) + sums.get(part, 0)
        yield from packed(sums)

    total = np.zeros(shape, dtype)
    for part, values in df.mapInArrow(partial, schema).repartition("part").mapInArrow(merged, schema).collect():
        total[part] = np.frombuffer(values, dtype)
    return total


def _deviation(whole: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum of (n x - S)^2 over each row, exact; None if a long cannot hold it."""
    rough = ((n * whole.astype(float) - np.array(sums, float)) ** 2).sum(1)
    if n * np.abs(whole).max(initial=0) < 2**62 and rough.max(initial=0.0) < 2**62:
        return ((n * whole - np.array(sums, np.int64)) ** 2).sum(1).tolist()
    exact = [sum((n * x - s) ** 2 for x, s in zip(row, sums, strict=True)) for row in whole.tolist()]
    return [x if x < 2**63 else None for x in exact]


def whiten(vectors: DataFrame, vector_col: str = "embedding", components: int = 32, scale: float = 64, offset: int = 1_000_000) -> DataFrame:
    """``vectors``, stored, with their whitened components and figures of the fit.

    - ``whitened``: the centred vector on each component (a unit eigenvector of the
      covariance, by falling variance), divided by the component's standard deviation;
    - ``deviation``: sum over entries of (n x - S)^2, with the sums S of the n fitted vectors
      (NULL beyond the range of a long);
    - ``n``, ``explained`` (each component's share of the variance) and ``identity_error``
      (largest difference of the whitened vectors' covariance from the identity), the same
      in every row.

    All usable vectors are fitted. NULL vectors, those with a NULL, NaN or infinite entry and
    those of another length than most get NULL results. There are at most ``components``
    components, fewer if the vectors vary in fewer directions, and none if all are equal or the
    table is empty. Repeated rows count as often as they occur. Input columns of the new names
    are replaced.
    """
    vectors = vectors.drop("n", "deviation", "whitened", "explained", "identity_error")
    only = vectors.select(F.col(vector_col).alias("v"))
    lengths = only.where("size(v) > 0").groupBy(F.size("v").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), "length").first()
    length = most.length if most else 1

    def low_and_high(batch: pa.RecordBatch) -> np.ndarray:
        whole = _whole(batch.column(0), length, scale, offset)[1]
        return np.stack([np.full(length, len(whole)), (whole >> _LOW_BITS).sum(0), (whole & ((1 << _LOW_BITS) - 1)).sum(0)])

    counts, high, low = _total(only, (3, length), np.int64, low_and_high).tolist()
    n = counts[0]
    sums = [(h << _LOW_BITS) + x for h, x in zip(high, low, strict=True)]
    means = [Fraction(s, max(1, n)) for s in sums]
    base = np.array([round(m) for m in means])
    rest = np.array([float(m - round(m)) for m in means])

    def centred(whole: np.ndarray) -> np.ndarray:
        return (whole - base) - rest  # whole numbers first, so no digit is lost

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x = centred(_whole(batch.column(0), length, scale, offset)[1])
        return x.T @ x

    covariance = _total(only, (length, length), np.float64, products) / max(1, n)
    variances, directions = leading_eigenpairs(covariance, components)
    used = int((variances > _LEAST_SHARE * max(variances.max(initial=0.0), 1e-300)).sum())
    variances, directions = variances[:used], directions[:, :used]
    explained = (variances / np.trace(covariance)).tolist() if used else []
    model = vectors.sparkSession.sparkContext.broadcast(directions / np.sqrt(variances))
    at = vectors.columns.index(vector_col)

    def project(batch: pa.RecordBatch) -> list[pa.Array]:
        usable, whole = _whole(batch.column(at), length, scale, offset)
        place = pa.array(np.cumsum(usable) - 1, mask=~usable)
        flat = pa.array((centred(whole) @ model.value).ravel())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(whole) + 1) * used, pa.int32()), flat)
        return [pa.array(_deviation(whole, n, sums), pa.int64()).take(place), lists.take(place)]

    found = stored(add_columns(vectors, "deviation bigint, whitened array<double>", project, rows=max(1, _CELLS // length)))

    def whitened_products(batch: pa.RecordBatch) -> np.ndarray:
        x = pc.list_flatten(batch.column(0)).to_numpy(zero_copy_only=False).reshape(-1, used)  # centred already
        return x.T @ x

    error = 0.0
    if used:
        spread = _total(found.select("whitened"), (used, used), np.float64, whitened_products) / n
        error = float(np.abs(spread - np.eye(used)).max())
    return found.withColumns(
        {
            "n": F.lit(n).cast("long"),
            "explained": F.lit(explained).cast("array<double>") if used else F.array().cast("array<double>"),
            "identity_error": F.lit(error),
        }
    )
