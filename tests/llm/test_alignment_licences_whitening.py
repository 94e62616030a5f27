"""Token alignment, licence notices and whitening against brute-force versions, on small odd tables.

All texts, notices and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm import queries
from fleetlens.llm.alignment import align, diagonal_cut, group_sizes, link_figures, overlaps
from fleetlens.llm.eigen import leading_eigenpairs
from fleetlens.llm.licenses import license_notices
from fleetlens.llm.tokens import tokenizer_file
from fleetlens.llm.whitening import whiten

NOTICE = "Released under the GNU General Public License, version 3."
TEXTS = [
    None, "", " ", "a", "  two  spaces ", "tab\tand\nline\r\nends", "<|endoftext|> and </s> are plain", "▁ is a real character ▁", "Ünïcödé 漢字 🙂 ﬁ",
    "the same text twice", "the same text twice", "x" * 3000, "It isn't the tokenizer's fault, they'll say. " * 200, NOTICE,
    "Licensed under CC BY-NC 4.0. All rights reserved. CC BY", "cc cc by by all rights reserved all rights reserved", "Der Hund mit Lizenz",
    "MIT License", "This is free and unencumbered software released into the public domain", "cc by " * 500, "CC-BY_SA 4.0 / ALL. RIGHTS, RESERVED",
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with small ``documents`` and ``embeddings``."""
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    vectors = np.random.default_rng(3).standard_normal((90, 40)).astype(np.float32).astype(float)
    vectors[:, 5] = vectors[:, 4]  # one direction without variance
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    rows += [(90, rows[0][1]), (91, None), (92, [None, *vectors[0, 1:].tolist()]), (93, [float("nan")] * 40), (94, [float("inf")] * 40), (95, []), (96, [1.0, 2.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder), rows


def _tokens(text):
    """(A tokens, B tokens) as (id, bytes), straight from the two libraries; none for texts that they change."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    if not text:
        return [], []
    shown = bytes(range(33, 127)) + bytes(range(161, 173)) + bytes(range(174, 256))
    others = [x for x in range(256) if x not in shown]
    value = {chr(x): x for x in shown} | {chr(256 + n): x for n, x in enumerate(others)}
    assert isinstance(a.decoder, decoders.ByteLevel)
    found_a = [(i, bytes(value[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    found_b = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        found_b.append((i, bytes.fromhex(piece[3:5]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()))
    same = all(b"".join(t for _, t in x) == (" " + text).encode() for x in (found_a, found_b))
    return (found_a, found_b) if same else ([], [])


def test_alignment_figures_against_plain_merging(spark, corpus):
    parsed, links, counts = [], [], Counter()
    for text in TEXTS:
        a, b = _tokens(text)
        ends = [dict(zip(np.cumsum([len(t) for _, t in x]).tolist(), range(len(x)), strict=True)) for x in (a, b)]
        both = sorted(ends[0].keys() & ends[1].keys())
        found = [(a[ends[0][e]][0], b[ends[1][e]][0]) for e in both]
        cuts = [(0, 0), *[(ends[0][e] + 1, ends[1][e] + 1) for e in both]]
        groups = [",".join(str(i) for i, _ in a[p:r]) + "|" + ",".join(str(i) for i, _ in b[q:s]) for (p, q), (r, s) in zip(cuts, cuts[1:], strict=False)]
        parsed.append((len(a), len(b), groups))
        links.append(found)
        counts.update(found)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    got = {r.doc_id: tuple(r)[1:] for r in queries.tokenizer_alignment(spark, corpus[0]).collect()}
    assert sum(1 for n, _, _ in parsed if not n) == 3  # NULL, empty, and the text with the space mark
    for i, ((n_a, n_b, groups), found) in enumerate(zip(parsed, links, strict=True)):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[x] == most[x[1]] for x in found)
        assert got[i] == (n_a, n_b, len(groups), len(found), best, sum(counts[x] for x in found), digest), TEXTS[i]


@pytest.mark.parametrize("piece", [1, 2, 7, 1000])
def test_overlaps_do_not_depend_on_the_pieces(piece):
    rng = np.random.default_rng(piece)
    for _ in range(20):
        a, b = (np.unique(rng.integers(1, 60, rng.integers(0, 40))) for _ in range(2))
        a, b = np.union1d(a, [60]), np.union1d(b, [60])
        wanted = [(int((a < e).sum()), int((b < e).sum()), e in a and e in b) for e in np.union1d(a, b)]
        got = [tuple(x) for part in overlaps(a, b, piece) for x in zip(*(y.tolist() for y in part), strict=True)]
        assert got == wanted
        both = np.intersect1d(a, b)
        sizes = group_sizes(a, b, piece)
        assert np.cumsum(sizes[0]).tolist() == [int((a <= e).sum()) for e in both]
        assert np.cumsum(sizes[1]).tolist() == [int((b <= e).sum()) for e in both]
        cut = diagonal_cut(a, b, piece)
        assert sum(cut) in (piece, piece + 1) or sum(cut) == len(a) + len(b)


def test_alignment_of_an_empty_table_and_clashing_columns(spark):
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    empty = spark.createDataFrame([], "doc_id long, text string, ids_a string, n_a string, a string")
    assert link_figures(empty, *paths).collect() == []
    one = spark.createDataFrame([(None, "one text", "x", "y", "z")] * 2, empty.schema)
    assert [(r.doc_id, r.a, r.n_a) for r in link_figures(one, *paths).collect()] == [(None, "z", 2)] * 2
    assert set(align(one, *paths).columns) == {"doc_id", "text", "n_a", "a", "ids_a", "ids_b", "group_a", "group_b"}


def test_licence_places_against_a_word_search(spark, corpus):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    got = {r.doc_id: r for r in queries.licence_labels(spark, corpus[0]).collect()}
    for i, text in enumerate(TEXTS):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(found)) if found[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        row = got[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(found), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({x for _, x in places}))
        assert {x for _, x in places} <= set(row.labels.split(",")) | {""} and 0 <= row.score <= 1
        assert (row.score > 0) == (row.labels != "")


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (NOTICE, ["gpl-3.0"]),
        ("GNU GPL v2 or MPL-2.0", ["gpl-2.0", "mpl-2.0"]),
        ("Licensed under the Apache License, Version 2.0 (the License)", ["apache-2.0"]),
        ("Licensed under the Fictional Test Licence", ["license-mention"]),
        ("GNU Lesser General Public License version 2.1 or any later version", ["lgpl-2.1-or-later"]),
        ("ein Text mit Bild", []),
        ("MIT License and CC BY-SA 4.0", ["mit", "cc-by-sa-4.0"]),
    ],
)
def test_most_specific_notice_stays(spark, text, labels):
    docs = spark.createDataFrame([(text, "clash")], "text string, notices string")
    row = license_notices(docs, {}).first()
    assert [n.label for n in row.notices] == labels


def test_whitening_against_numpy(spark, corpus):
    folder, rows = corpus
    used = [(i, v) for i, v in rows if i <= 90]
    x = np.floor(64 * np.array([v for _, v in used])).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1][:32], directions[:, ::-1][:, :32]
    wanted = centred @ directions / np.sqrt(variances)
    got = queries.whitened_embeddings(spark, folder).toPandas()
    assert len(got) == n * 32 and got.n.eq(n).all() and got.identity_error.max() < 1e-9
    by_vector = got.pivot(index="vec_id", columns="component", values="whitened").loc[[i for i, _ in used]].to_numpy()
    signs = np.sign((by_vector * wanted).sum(0))
    assert np.allclose(by_vector * signs, wanted, atol=1e-8)
    assert np.allclose(got.groupby("component").explained.first(), variances / np.trace(centred.T @ centred / n), rtol=1e-9)
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True)) for (i, _), row in zip(used, x, strict=True)}
    assert got.groupby("vec_id").deviation.first().to_dict() == exact


def test_whitening_of_degenerate_tables(spark):
    schema = "embedding array<double>, n string, whitened string"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    same = whiten(spark.createDataFrame([([1.0, 2.0], "a", "b")] * 3 + [(None, "a", "b")], schema)).collect()
    assert [(r.n, r.whitened, r.deviation) for r in sorted(same, key=lambda r: r.embedding is None)] == [(3, [], 0)] * 3 + [(3, None, None)]
    huge = whiten(spark.createDataFrame([([1e300, 0.0],), ([-1e300, 1.0],)], "embedding array<double>")).collect()
    assert all(len(r.whitened) == 1 and abs(abs(r.whitened[0]) - 1) < 1e-6 and r.deviation is None for r in huge)


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 0], [3], [2, -7], [0, 0], [1, 1 - 1e-9, 1e-3, 0.0, 0.0, -1]])
def test_eigenpairs_of_close_and_repeated_values(values):
    basis = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))[0]
    matrix = basis * np.array(values, float) @ basis.T
    found, vectors = leading_eigenpairs(matrix, 4)
    assert np.allclose(found, sorted(values, reverse=True)[:4], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(1, np.abs(values).max()))
