"""Sorted runs of equally long strings, front-coded, and their merge by a loser tree.

In a front-coded run each string comes as the length of the prefix it shares with the one
before and the bytes after it. The merge keeps, for every run, how long a prefix its next
string shares with the last string put out, and compares strings only behind that prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def front_coded(strings: np.ndarray) -> tuple[bytes, bytes]:
    """(shared prefix lengths, remaining bytes) of the sorted, different rows of a byte matrix."""
    shared = np.zeros(len(strings), np.uint8)
    shared[1:] = (strings[1:] != strings[:-1]).argmax(1)
    return shared.tobytes(), strings[np.arange(strings.shape[1]) >= shared[:, None]].tobytes()


def _decoded(run: tuple[bytes, bytes], size: int) -> Iterator[tuple[bytes, int]]:
    string, at = b"", 0
    for shared in run[0]:
        string = string[:shared] + run[1][at : at + size - shared]
        at += size - shared
        yield string, shared


def merged(runs: list[tuple[bytes, bytes]], size: int) -> Iterator[tuple[bytes, int]]:
    """All strings of the runs in order, each with the prefix length it shares with the one before."""
    width = 1 << max(0, len(runs) - 1).bit_length()
    sources = [_decoded(r, size) for r in runs]
    ended = (b"", -1)
    strings, known = [b""] * width, [-1] * width
    for k, source in enumerate(sources):
        strings[k], known[k] = next(source, ended)

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser then knows what it shares with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        at = known[a]
        if at < 0:
            return a, b
        x, y = strings[a], strings[b]
        if x[at:] == y[at:]:
            at = size
        else:
            while x[at] == y[at]:
                at += 1
            if x[at] > y[at]:
                a, b = b, a
        known[b] = at
        return a, b

    losers, winners = [0] * width, [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if width > 1 else 0
    while known[best] >= 0:
        yield strings[best], known[best]
        strings[best], known[best] = next(sources[best], ended)
        node = (best + width) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
