"""Exact medians without bringing all values together.

Values are counted in wide ranges first, then the one or two ranges that hold the middle
values are counted in narrower ones, down to single values. Every count is combined before
it is shuffled, and no task sees more than the counts of one level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Widths of the ranges of each pass; the last pass counts single values.
WIDTHS = (1000.0, 1.0)


def exact_medians(df: DataFrame, columns: Sequence[str], widths: Sequence[float] = WIDTHS) -> DataFrame:
    """One row with ``med_{column}`` for every column (a double) and ``n``, the number of rows.

    NULL and NaN values are left out; between two middle values the median is their mean. Without
    values it is NULL. Passes read ``df`` again, so store it first if it is costly to make.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("_metric"), F.col(c).cast("double").alias("_value")) for i, c in enumerate(columns)]))
    values = df.select(pairs.alias("_p")).select("_p.*").where("_value IS NOT NULL AND NOT isnan(_value)")
    # The middle values by their rank from 1: one for an odd number of values, two for an even one.
    totals = values.groupBy("_metric").agg(F.count(F.lit(1)).alias("_n"))
    wanted = totals.select("_metric", F.explode(F.array_distinct(F.array(F.expr("(_n + 1) div 2"), F.expr("_n div 2 + 1")))).alias("_rank"))
    wanted = wanted.withColumns({"_which": F.col("_rank"), "_range": F.lit(0.0)})
    # A range is known by its number; 0 of an endless width holds everything.
    within = values.withColumn("_range", F.lit(0.0))
    for width in (*widths, None):
        narrower = F.col("_value") if width is None else F.floor(F.col("_value") / width).cast("double")
        held = within.join(F.broadcast(wanted), ["_metric", "_range"]).withColumn("_range", narrower)
        counts = held.groupBy("_metric", "_which", "_rank", "_range").agg(F.count(F.lit(1)).alias("_n"))
        upto = F.sum("_n").over(Window.partitionBy("_metric", "_which").orderBy("_range"))
        found = counts.withColumn("_upto", upto).where("_rank > _upto - _n AND _rank <= _upto")
        wanted = found.select("_metric", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank"), "_which", "_range")
        within = values.withColumn("_range", narrower)
    medians = [F.avg(F.when(F.col("_metric") == i, F.col("_range"))).alias(f"med_{c}") for i, c in enumerate(columns)]
    return wanted.agg(*medians).crossJoin(df.agg(F.count(F.lit(1)).alias("n")))
