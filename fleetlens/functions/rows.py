"""Row filters on parsed columns that keep each parse evaluated once.

Catalyst pushes a ``filter`` below the projections that compute the columns
it tests, replacing each column by its defining expression. For cheap
expressions that is what makes filters reach the scan; for text parsing it
means every regular expression of the parse runs again inside the filter.
``keep_rows`` expresses the filter as a generator over an array of zero or
one row, which is not pushed through projections, so the parsed values are
computed once and then kept or dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Callable[[Callable[[str], Column]], Column]) -> DataFrame:
    """Rows of ``df`` for which ``condition(col)`` holds; ``col(name)`` gives a column of the row."""
    row = F.struct(*[F.col(c) for c in df.columns])
    keep = F.coalesce(condition(F.col), F.lit(False))
    return df.select(F.explode(F.when(keep, F.array(row))).alias("_row")).select("_row.*")
