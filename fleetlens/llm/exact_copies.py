"""Exact copies: texts that are equal once each run of white space is one space.

Candidates are refined in steps: texts alone in their (length, hash of the first
characters) group cannot have a copy and are never hashed in full or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import clean_text, key_filter, may_hold, stored


def squeezed(text_col: str) -> Column:
    """The text with each run of ASCII white space as one space; NULL is the empty text."""
    return F.regexp_replace(clean_text(text_col), "[ \\x09-\\x0D]+", " ")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", head_chars: int = 64) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept`` for every row.

    Of equal texts the row with the smallest id is kept; rows that also share that id are
    kept or dropped together. NULL texts are empty texts, and equal to each other. A NULL id
    is never the smallest unless all ids of the group are NULL. Input columns named like the
    three new ones are replaced. An empty table gives an empty result.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    body = squeezed(text_col)
    sketch = {"_size": F.octet_length(body), "_head": F.xxhash64(F.substring(body, 1, head_chars))}
    sizes = docs.select(*[c.alias(n) for n, c in sketch.items()]).groupBy("_size", "_head").count()
    candidates = key_filter(sizes.where("count > 1"), "_size", "_head")
    checked = may_hold(docs.withColumns(sketch), candidates, "_size", "_head", flag="__maybe").drop("_size", "_head")

    alone = checked.where(~F.col("__maybe")).drop("__maybe").withColumns({"keep_id": F.col(id_col), "group_size": F.lit(1).cast("long")})
    hashed = checked.where("__maybe").drop("__maybe").withColumn("_digest", F.sha2(body, 256))
    groups = hashed.groupBy("_digest").agg(F.min(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(groups.where("group_size > 1"))
    grouped = hashed.join(groups, "_digest", "left").drop("_digest")
    grouped = grouped.withColumns(
        {"keep_id": F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id")), "group_size": F.coalesce("group_size", F.lit(1).cast("long"))}
    )
    return alone.unionByName(grouped).withColumn("kept", F.col("keep_id").eqNullSafe(F.col(id_col)))
