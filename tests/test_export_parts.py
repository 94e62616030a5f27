"""CSV exports split at any line give the rows of Python's own CSV reader. All values are made up."""

from __future__ import annotations

import csv
import random
from collections import Counter

import pytest

from fleetlens.sources.exports import read_layouts

VALUES = ["", "a", "12,5", 'say "no"', "two\nlines", "three\r\nlong\n\nlines", '"', "\n", '","', "ñ é", " padded ", "x" * 300]


@pytest.mark.parametrize("part_bytes", [40, 300, 1 << 20])
def test_split_exports_keep_every_value(spark, tmp_path, part_bytes):
    rng = random.Random(part_bytes)
    wanted = Counter()
    for name, end in (("a", "\n"), ("b", "\r\n")):
        rows = [[str(k), *rng.choices(VALUES, k=3)] for k in range(60)]
        with open(tmp_path / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator=end)
            writer.writerows([["n", "p", "q", "r"], *rows])
        wanted.update(tuple(v or None for v in row) for row in rows)
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", 0)
        (found,) = read_layouts(spark, str(tmp_path), "unknown_feed")
        got = Counter(tuple(r) for r in found.collect())
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert got == wanted
