"""Ranks made by many tasks, and efficiency indexes worked out by hand."""

from __future__ import annotations

import pytest
from fleetlens.operators.scoring import efficiency_ranking

FEATURES = "unit string, model string, l100 double, km double, severity double, tons double, tonkm double, score double"


# Two peers lie one deviation from their mean, so they score 1 + 1.5 tanh(0.4) = 1.5699 and 0.4301.
UNSCORED_OR_SCORED = [
    # Without driving scores: 0.8 consumption, 0.1 distance, 0.1 speed.
    (("A30", "A", 30.0, 1000.0, 0.0, 0.0, None, None), (1, 145.6, "efficient")),
    (("A40", "A", 40.0, 1000.0, 0.0, 0.0, None, None), (5, 54.4, "critical")),
    # With them: 0.5 consumption, 0.4 driving, 0.1 speed; the better driver uses more fuel.
    (("S30", "S", 30.0, 1000.0, 0.0, 0.0, None, 80.0), (2, 105.7, "efficient")),
    (("S40", "S", 40.0, 1000.0, 0.0, 0.0, None, 100.0), (4, 94.3, "attention")),
    # A unit without peers is average.
    (("LONE", "L", 90.0, 5.0, 70.0, 0.0, None, None), (3, 100.0, "normal")),
]
LOADED = [
    # Some scored unit has load, so others weigh 0.9 consumption, 0.1 speed. Units with ton-km are
    # compared by ton-km per litre, whatever their litres per 100 km, and the rest among themselves.
    (("T30", "P", 80.0, 1000.0, 0.0, 9.0, 30.0, None), (2, 151.3, "efficient")),
    (("T10", "P", 20.0, 1000.0, 0.0, 9.0, 10.0, None), (5, 48.7, "critical")),
    (("R30", "P", 30.0, 1000.0, 0.0, 0.0, None, None), (1, 151.3, "efficient")),
    (("R40", "P", 40.0, 1000.0, 0.0, 0.0, None, None), (4, 48.7, "critical")),
    (("X", "X", 35.0, 1000.0, 0.0, 5.0, 3.0, 90.0), (3, 100.0, "normal")),
]


@pytest.mark.parametrize("cases", [UNSCORED_OR_SCORED, LOADED], ids=["scores", "loads"])
def test_index_of_hand_built_units(spark, cases):
    index = efficiency_ranking(spark.createDataFrame([row for row, _ in cases], FEATURES))
    assert {r.unit: (r.rank, r["index"], r["class"]) for r in index.collect()} == {row[0]: found for row, found in cases}
