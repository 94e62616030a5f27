"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections, its largest
eigenvalues are enclosed by bisection with Sturm counts, and inverse iteration gives their
vectors, which are made orthogonal again within clusters of close eigenvalues.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, reflectors): reflector k is zero up to position k and of length one."""
    a = np.array(matrix, float)
    size = len(a)
    reflectors = np.zeros((max(0, size - 2), size))
    for k in range(size - 2):
        column = a[k + 1 :, k]
        length = np.linalg.norm(column)
        if length == 0:
            continue
        v = column.copy()
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        reflectors[k, k + 1 :] = v
        below = a[k + 1 :, k + 1 :]
        p = below @ v
        p -= (p @ v) * v
        below -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1, k] = -np.copysign(length, column[0])
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflectors


def below(diagonal: np.ndarray, off: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Sturm counts: how many eigenvalues of the tridiagonal matrix lie below each limit."""
    tiny = _EPS**2 * max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0))
    count = np.zeros(len(limits), np.int64)
    pivot = np.ones(len(limits))
    for k, centre in enumerate(diagonal):
        pivot = centre - limits - (off[k - 1] ** 2 / pivot if k else 0.0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def largest(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of the tridiagonal matrix, in falling order."""
    size = len(diagonal)
    reach = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    spread = max(abs(low[0]), abs(high[0]))
    low, high = low - 4 * _EPS * spread, high + 4 * _EPS * spread
    rank = size - 1 - np.arange(k)  # eigenvalues below the wanted one
    for _ in range(200):
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= _EPS * np.abs(middle))).all():
            break
        under = below(diagonal, off, middle) <= rank
        low, high = np.where(under, middle, low), np.where(under, high, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solutions of (T - shift) y = right for every shift, by elimination with row exchanges."""
    size, tiny = len(diagonal), _EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0))
    y = right.copy()
    # Upper factor: three diagonals, as exchanged rows reach one place further.
    upper = np.zeros((3, size, len(shifts)))
    first, second = diagonal[0] - shifts, np.full(len(shifts), off[0] if size > 1 else 0.0)
    for k in range(size - 1):
        low, centre = np.full(len(shifts), off[k]), diagonal[k + 1] - shifts
        after = np.full(len(shifts), off[k + 1] if k + 2 < size else 0.0)
        swap = np.abs(low) > np.abs(first)
        upper[0, k] = np.where(swap, low, np.where(np.abs(first) < tiny, tiny, first))
        upper[1, k] = np.where(swap, centre, second)
        upper[2, k] = np.where(swap, after, 0.0)
        factor = np.where(swap, first, low) / upper[0, k]
        here, below_ = np.where(swap, y[k + 1], y[k]), np.where(swap, y[k], y[k + 1])
        y[k], y[k + 1] = here, below_ - factor * here
        first, second = np.where(swap, second, centre) - factor * upper[1, k], np.where(swap, 0.0, after) - factor * upper[2, k]
    upper[0, -1] = np.where(np.abs(first) < tiny, tiny, first)
    for k in range(size - 1, -1, -1):
        if k + 1 < size:
            y[k] -= upper[1, k] * y[k + 1]
        if k + 2 < size:
            y[k] -= upper[2, k] * y[k + 2]
        y[k] /= upper[0, k]
    return y


def _orthogonal(vectors: np.ndarray, cluster: np.ndarray) -> np.ndarray:
    """Columns of length one, each orthogonal to the earlier ones of its cluster."""
    for k in range(vectors.shape[1]):
        vectors[:, k] /= np.linalg.norm(vectors[:, k])
        earlier = vectors[:, :k][:, cluster[:k] == cluster[k]]
        for _ in range(2 if earlier.shape[1] else 0):  # twice, as one pass loses digits
            vectors[:, k] -= earlier @ (earlier.T @ vectors[:, k])
            vectors[:, k] /= np.linalg.norm(vectors[:, k])
    return vectors


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues in falling order and their unit vectors as columns."""
    size = len(matrix)
    k = min(k, size)
    if k == 0:
        return np.zeros(0), np.zeros((size, 0))
    diagonal, off, reflectors = tridiagonal(matrix)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0))
    if norm == 0:
        return np.zeros(k), np.eye(size)[:, :k]
    values = largest(diagonal, off, k)
    cluster = np.cumsum(np.concatenate([[False], values[:-1] - values[1:] > 1e-3 * norm]))
    vectors = np.random.default_rng(1).standard_normal((size, k))
    for _ in range(4):
        vectors = _orthogonal(_solve(diagonal, off, values, vectors), cluster)
    for v in reflectors[::-1]:
        vectors -= 2 * np.outer(v, v @ vectors)
    return values, vectors
