"""Alignment of the token ids that two tokenizers give the same texts.

Both tokenizers cut a text's bytes at their own places. Merging the two sorted lists of token
ends shows which tokens overlap and where both end. The merge is divided along diagonals:
a binary search on each finds how many ends of either list come before it, so every piece
has the same amount of work and needs no other piece. The pieces' overlaps are then joined
into groups, the shortest runs of tokens that cover the same bytes in both tokenizations.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import add_columns, as_bytes, small_batches, stored
from fleetlens.llm.tokens import encoder, token_bytes

#: Token ends that one piece of the merge holds.
PIECE = 1 << 16
_SLICE = 1 << 19  # bytes of text aligned at once


def diagonal_cut(ends_a: np.ndarray, ends_b: np.ndarray, diagonal: int) -> tuple[int, int]:
    """How many ends of each list are among the first ``diagonal`` of both, equal ends kept together."""
    low, high = max(0, diagonal - len(ends_b)), min(diagonal, len(ends_a))
    while low < high:
        middle = (low + high) // 2
        if ends_a[middle] <= ends_b[diagonal - 1 - middle]:
            low = middle + 1
        else:
            high = middle
    a, b = low, diagonal - low
    if 0 < a and b < len(ends_b) and ends_a[a - 1] == ends_b[b]:
        b += 1
    return a, b


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray, piece: int = PIECE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(A token, B token, whether both end together) of all overlaps, in order, a piece at a time."""
    total = len(ends_a) + len(ends_b)
    cuts = [diagonal_cut(ends_a, ends_b, d) for d in [*range(0, total, piece), total]]
    for (a0, b0), (a1, b1) in zip(cuts, cuts[1:], strict=False):
        a, b = ends_a[a0:a1], ends_b[b0:b1]
        b_at_a, a_at_b = np.searchsorted(b, a), np.searchsorted(a, b)
        together = np.zeros(len(a), bool)
        inside = b_at_a < len(b)
        together[inside] = b[b_at_a[inside]] == a[inside]
        alone = np.ones(len(b), bool)
        alone[b_at_a[together]] = False
        # An overlap stands where its first token ends: after all ends before that.
        out = np.empty((3, len(a) + int(alone.sum())), np.int64)
        ties = np.cumsum(together)
        at_a = np.arange(len(a)) + b_at_a - (ties - together)
        at_b = (np.arange(len(b)) + a_at_b - np.concatenate([[0], ties])[a_at_b])[alone]
        out[:, at_a] = a0 + np.arange(len(a)), b0 + b_at_a, together
        out[:, at_b] = a0 + a_at_b[alone], b0 + np.flatnonzero(alone), np.zeros(len(at_b))
        yield out[0], out[1], out[2].astype(bool)


def group_sizes(ends_a: np.ndarray, ends_b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of A and of B tokens of each group; a group may span several pieces."""
    last = [(a[together], b[together]) for a, b, together in overlaps(ends_a, ends_b, piece)]
    if not last:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    last_a, last_b = (np.concatenate(x) for x in zip(*last, strict=True))
    return np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)


@lru_cache(maxsize=2)
def _pieces_encoder(path: str) -> tuple[object, pa.Array]:
    """A SentencePiece model and the bytes of each of its ids."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, pa.array(
        [bytes([int(x[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", x) else x.replace("▁", " ").encode() for x in names], pa.large_binary()
    )


def _ends(ids: np.ndarray, known: pa.Array) -> tuple[bytes, np.ndarray]:
    """The tokens' bytes joined, and where each token ends in them."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    found = known.take(pa.array(ids))
    return found.buffers()[2].to_pybytes(), np.frombuffer(found.buffers()[1], np.int64, len(ids) + 1)[1:]


_COLUMNS = ("ids_a", "ids_b", "group_a", "group_b")


def _aligned(column: pa.Array, tokenizer: str, piece_model: str) -> pa.RecordBatch:
    """The columns that :func:`align` adds, for a column of texts."""
    texts = column.to_pylist()
    rows = [row for row, text in enumerate(texts) if text]
    wanted = [" " + texts[row] for row in rows]
    model, known_b = _pieces_encoder(piece_model)
    found_a = encoder(tokenizer).encode(wanted)
    found_b = (array("I", model.encode(texts[row])).tobytes() for row in rows)
    known_a = token_bytes(tokenizer)
    out: list[list[bytes]] = [[b""] * len(texts) for _ in _COLUMNS]
    good = []
    for row, want, a, b in zip(rows, map(str.encode, wanted), found_a, found_b, strict=True):
        if all(_ends(np.frombuffer(x, "<u4"), known)[0] == want for x, known in ((a, known_a), (b, known_b))):
            good.append((row, a, b))
    # All texts are merged as one, each followed by the next.
    ids_a, ids_b = (np.frombuffer(b"".join(g[k] for g in good), "<u4") for k in (1, 2))
    sizes = np.stack(group_sizes(_ends(ids_a, known_a)[1], _ends(ids_b, known_b)[1])).astype("<u4")
    groups_until = np.searchsorted(np.cumsum(sizes[0]), np.cumsum([len(a) // 4 for _, a, _ in good]), "left") + 1
    first = 0
    for (row, a, b), last in zip(good, groups_until.tolist(), strict=True):
        for values, value in zip(out, (a, b, sizes[0, first:last].tobytes(), sizes[1, first:last].tobytes()), strict=True):
            values[row] = value
        first = last
    return pa.RecordBatch.from_arrays([pa.array(values, pa.binary()) for values in out], names=_COLUMNS)


def align(docs: DataFrame, tokenizer: str, piece_model: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the token ids of both tokenizers and the groups that align them.

    ``tokenizer`` is a byte-level vocabulary (A), ``piece_model`` a SentencePiece model (B),
    which puts a space before each text, so A gets one too. New columns, all little-endian
    unsigned 32-bit numbers: ``ids_a``, ``ids_b``, and for each group how many of them it has,
    ``group_a`` and ``group_b``. Special tokens' strings are ordinary text. NULL and empty
    texts, and texts that a tokenizer changes, so that its tokens do not join to the text's
    bytes, have no ids. Input columns of these names are replaced; repeated rows stay.
    """
    docs = docs.drop(*_COLUMNS)
    at = docs.columns.index(text_col)
    schema = ", ".join(f"{c} binary" for c in _COLUMNS)
    return add_columns(docs, schema, lambda batch: _aligned(batch.column(at), tokenizer, piece_model).columns, size=_SLICE)


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column, and how many each row has."""
    values = as_bytes(column)
    return np.frombuffer(b"".join(values), "<u4").astype(np.int64), np.array([len(x) // 4 for x in values], np.int64)


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The last A and B id of each group as one number, and the groups of each row."""
    (ids_a, _), (ids_b, _), (group_a, n), (group_b, _) = (_numbers(batch.column(c)) for c in ("ids_a", "ids_b", "group_a", "group_b"))
    return ids_a[np.cumsum(group_a) - 1] << 32 | ids_b[np.cumsum(group_b) - 1], n


def link_counts(links: DataFrame) -> DataFrame:
    """(pair, n): how often each number occurs in the binary column ``links``.

    A pair is an A id (upper 32 bits) and a B id that end together, so one of the tokens ends
    with the other's bytes. Both vocabularies thus bound the number of pairs, at most a few for
    each token, whatever the size of the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in small_batches(batches):
            new, n = np.unique(np.frombuffer(b"".join(as_bytes(batch.column(0))), "<i8"), return_counts=True)
            pairs, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    return links.select("links").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def _digests(batch: pa.RecordBatch) -> list[str]:
    """SHA-256 of each row's groups, written ``a1,a2|b1;a3|b2,b3`` in decimal; '' without tokens."""
    (ids_a, n_a), (ids_b, n_b), (group_a, _), (group_b, _) = (_numbers(batch.column(c)) for c in ("ids_a", "ids_b", "group_a", "group_b"))
    if not len(ids_a):
        return [""] * batch.num_rows
    before_b, until_a = np.cumsum(group_b) - group_b, np.cumsum(group_a)
    place_a = np.arange(len(ids_a)) + np.repeat(before_b, group_a)
    place_b = np.arange(len(ids_b)) + np.repeat(until_a, group_b)
    ids = np.empty(len(ids_a) + len(ids_b), np.int64)
    ids[place_a], ids[place_b] = ids_a, ids_b
    digits = np.arange(ids.max() + 1).astype("S")
    text = np.zeros((len(ids), digits.itemsize + 1), np.uint8)
    text[:, :-1] = digits.view(np.uint8).reshape(-1, digits.itemsize)[ids]
    text[:, -1] = ord(",")
    text[place_a[until_a - 1], -1] = ord("|")
    text[place_b[np.cumsum(group_b) - 1], -1] = ord(";")
    shown = text != 0
    ends = np.concatenate([[0], np.cumsum(shown.sum(1))])[np.concatenate([[0], np.cumsum(n_a + n_b)])].tolist()
    data = text[shown].tobytes()
    return [hashlib.sha256(data[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(ends, ends[1:], strict=False)]


def link_figures(docs: DataFrame, tokenizer: str, piece_model: str, text_col: str = "text") -> DataFrame:
    """Figures of each row's alignment, beside those of the whole corpus.

    ``n_a``, ``n_b``, ``n_groups``; ``n_links`` pairs of an A and a B token that end together;
    ``n_best`` links that are their B id's most frequent in the corpus, ties included;
    ``count_sum``, the corpus counts added over the row's links; ``groups_sha256``, the digest of
    all groups. All are zero or '' for texts without ids (see :func:`align`); an empty table
    gives an empty result. Input columns of these names are replaced.
    """
    docs = docs.drop("n_a", "n_b", "n_groups", "links", "groups_sha256", "n_links", "n_best", "count_sum")
    at = docs.columns.index(text_col)

    def figures(batch: pa.RecordBatch) -> list[pa.Array]:
        aligned = _aligned(batch.column(at), tokenizer, piece_model)
        links, n = _links(aligned)
        ends = (8 * np.concatenate([[0], np.cumsum(n)])).tolist()
        data = links.astype("<i8").tobytes()
        tokens = [pa.array([len(x) // 4 for x in as_bytes(aligned.column(c))], pa.int64()) for c in ("ids_a", "ids_b")]
        parts = pa.array([data[a:b] for a, b in zip(ends, ends[1:], strict=False)], pa.binary())
        return [*tokens, pa.array(n), pa.array(_digests(aligned)), parts]

    schema = "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links binary"
    found = stored(add_columns(docs, schema, figures, size=_SLICE).drop(text_col))
    counted = link_counts(found).orderBy("pair").toArrow()  # bounded by the vocabularies
    pairs, counts = (np.asarray(counted[c], np.int64) for c in ("pair", "n"))
    second = pairs & 0xFFFFFFFF
    most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, second, counts)
    table = found.sparkSession.sparkContext.broadcast((pairs, counts, counts == most[second]))
    column = found.columns.index("links")

    def compare(batch: pa.RecordBatch) -> list[pa.Array]:
        pairs, counts, best = table.value
        links = as_bytes(batch.column(column))
        n = np.array([len(x) // 8 for x in links], np.int64)
        place = np.searchsorted(pairs, np.frombuffer(b"".join(links), "<i8"))
        ends = np.concatenate([[0], np.cumsum(n)])
        sums = (np.concatenate([[0], np.cumsum(values[place])])[ends] for values in (best, counts))
        return [pa.array(n), *(pa.array(np.diff(x).astype(np.int64)) for x in sums)]

    return add_columns(found, "n_links bigint, n_best bigint, count_sum bigint", compare).drop("links")
