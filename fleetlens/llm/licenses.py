"""Licence notices in texts, by ordered signature rules.

Every rule is a regular expression with a keyword: it runs only on texts that hold its keyword
as a word. Rules come in order of priority. A match is suppressed if it lies within a match kept
for an earlier rule or contains one, so that a notice counts once, under its most specific label.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping
from functools import lru_cache
from importlib.resources import files
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.llm.decontaminate import merged, words
from fleetlens.llm.tables import add_columns, as_bytes

#: Share of chance matches that each further word of a notice leaves.
_CHANCE = 0.6
Detection = tuple[int, int, str]  # first word, past the last, label


def parsed_rules(text: str) -> list[tuple[str, bytes, re.Pattern[bytes]]]:
    """(label, keyword, expression) of each line; empty lines and those that start with # are left out."""
    rules = []
    for line in text.splitlines():
        if line and not line.startswith("#"):
            label, keyword, expression = line.split(" ", 2)
            rules.append((label, keyword.encode(), re.compile(f" {expression}(?= )".encode())))
    return rules


@lru_cache(maxsize=1)
def _signatures() -> tuple[list[tuple[str, bytes, re.Pattern[bytes]]], frozenset[bytes]]:
    rules = parsed_rules(files("fleetlens.llm").joinpath("license_rules.txt").read_text("utf-8"))
    return rules, frozenset(keyword for _, keyword, _ in rules)


def _places(text: bytes, phrase: bytes) -> Iterator[tuple[int, int]]:
    """Where the words of ``phrase`` stand in a text of words between single spaces, overlaps included."""
    at = text.find(b" " + phrase + b" ")
    while at >= 0:
        yield at, at + len(phrase) + 1
        at = text.find(b" " + phrase + b" ", at + 1)


class _Kept:
    """Kept detections by their start, with the furthest end up to each and the nearest from each on."""

    def __init__(self) -> None:
        self.all: list[Detection] = []
        self._starts: list[int] = []
        self._reach: list[int] = []
        self._nearest: list[int] = []

    def _nested(self, a: int, b: int) -> bool:
        """Whether the span lies within a kept detection or holds one."""
        upto, since = bisect_right(self._starts, a), bisect_left(self._starts, a)
        return (upto > 0 and self._reach[upto - 1] >= b) or (since < len(self._starts) and self._nearest[since] <= b)

    def add(self, label: str, spans: list[tuple[int, int]]) -> None:
        """Keep the spans of one rule that are not nested with a detection kept before."""
        new = [(a, b) for a, b in spans if not self._nested(a, b)]
        if new:
            self.all = sorted([*self.all, *((a, b, label) for a, b in new)])
            self._starts = [a for a, _, _ in self.all]
            self._reach = list(accumulate((b for _, b, _ in self.all), max))
            self._nearest = list(accumulate((b for _, b, _ in reversed(self.all)), min))[::-1]


def scan(text: bytes, phrases: Mapping[bytes, str]) -> tuple[int, list[Detection], list[Detection]]:
    """(number of words, places of the phrases, detections of the rules) of one text."""
    found = words(text)
    rules, keywords = _signatures()
    gates = keywords.union(max(p.split(), key=len) for p in phrases)
    if gates.isdisjoint(found):
        return len(found), [], []
    present = gates.intersection(found)
    spaced = b" " + b" ".join(found) + b" "
    spaces = np.flatnonzero(np.frombuffer(spaced, np.uint8) == 32)

    def in_words(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
        return [(a, b) for a, b in np.searchsorted(spaces, np.array(spans, np.int64).reshape(-1, 2)).tolist()]

    places = sorted((a, b, label) for phrase, label in phrases.items() for a, b in in_words(list(_places(spaced, phrase))))
    kept = _Kept()
    for label, keyword, expression in rules:
        if keyword in present:
            kept.add(label, in_words([m.span() for m in expression.finditer(spaced)]))
    return len(found), places, kept.all


def license_notices(docs: DataFrame, phrases: Mapping[str, str], text_col: str = "text") -> DataFrame:
    """``docs`` with the licence notices in their texts.

    - ``n_words``: runs of digits, letters (A-Z in lower case) and non-ASCII characters;
    - ``phrase_places``: every place of the given phrases (words with one space between them,
      by label), which no rule suppresses;
    - ``notices``: what the signature rules found and kept;
    - ``license_score``: 0 without either, nearer to 1 the more words they cover.

    Places are word ranges (``first``, ``past_last``, ``label``), sorted. NULL texts are empty;
    an empty table gives an empty result. Input columns of these names are replaced; repeated
    rows stay.
    """
    docs = docs.drop("n_words", "phrase_places", "notices", "license_score")
    at = docs.columns.index(text_col)
    wanted = {phrase.encode(): label for phrase, label in phrases.items()}
    spans = pa.list_(pa.struct([("first", pa.int64()), ("past_last", pa.int64()), ("label", pa.string())]))

    def named(found: list[Detection]) -> list[dict[str, object]]:
        return [{"first": a, "past_last": b, "label": label} for a, b, label in found]

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        counts, places, notices, scores = [], [], [], []
        for text in as_bytes(batch.column(at)):
            n, phrase_places, kept = scan(text, wanted)
            counts.append(n)
            places.append(named(phrase_places))
            notices.append(named(kept))
            covered = sum(b - a for a, b in merged((a, b) for a, b, _ in phrase_places + kept))
            scores.append(1 - _CHANCE**covered)
        return [pa.array(counts, pa.int64()), pa.array(places, spans), pa.array(notices, spans), pa.array(scores, pa.float64())]

    span = "array<struct<first:bigint,past_last:bigint,label:string>>"
    return add_columns(docs, f"n_words bigint, phrase_places {span}, notices {span}, license_score double", compute)
