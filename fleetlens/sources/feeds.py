"""Raw fleet feeds and how to read them.

Feeds land as exports typed by people, so every column except the export
timestamp is read as text with a fixed schema and typed later by the
cleaning jobs. A feed lives at ``{root}/{name}.{format}``; Parquet is the
default and CSV exports with a header line are read with the same schema.
The fuel-card log is the exception: it is read by column position, since
its headers change between exports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "fuel_readings": T.StructType(
        [T.StructField(c, S) for c in ("plate", "reading_date", "distance", "litres", "l100", "brand", "company", "tag", "engine_time")]
        + [T.StructField("exported_at", T.TimestampNTZType())]
    ),
    "speed_alerts": T.StructType(
        [T.StructField(c, S) for c in ("unit", "event_time", "latitude", "longitude", "location", "event_type", "severity", "remark", "speed")]
    ),
    "route_sheets": T.StructType(
        [T.StructField(c, S) for c in ("sheet_no", "units", "trip_date", "delivered_kg", "status", "destination")]
    ),
    "score_sheets": T.StructType([T.StructField(c, S) for c in ("sheet", "month", "plate", "general_score")]),
    "repair_orders": T.StructType(
        [T.StructField("order_id", T.LongType())]
        + [T.StructField(c, S) for c in ("plate", "repair_date", "amount", "detail", "workshop")]
    ),
    "fleet_units": T.StructType(
        [T.StructField(c, S) for c in ("plate", "model", "brand", "company")]
        + [T.StructField("in_service_since", T.TimestampNTZType())]
    ),
    "price_scenarios": T.StructType([T.StructField("scenario", S), T.StructField("pct_change", T.DoubleType())]),
}

RAW_FEEDS = ("fuel_readings", "speed_alerts", "route_sheets", "score_sheets", "repair_orders", "fuel_card_log")


def feed_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_feed(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw feed with its fixed schema (positional feeds keep the file's own).

    For CSV exports, columns that some or all files lack are NULL. To clean
    such rows by what their own export offers, use
    ``fleetlens.sources.exports.read_layouts``.
    """
    path = feed_path(root, name, fmt)
    if fmt == "csv":
        from fleetlens.sources.exports import read_layouts

        found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), read_layouts(spark, path, name))
        if name not in RAW_SCHEMAS:
            return found
        fields = RAW_SCHEMAS[name].fields
        return found.select(*[(found[f.name] if f.name in found.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.format(fmt).load(path)


def positional(df: DataFrame, positions: dict[int, str], minimum: int) -> DataFrame:
    """Select columns by position and rename them; reject a feed with too few columns."""
    cols = df.columns
    if len(cols) < minimum:
        raise ValueError(f"feed has {len(cols)} columns, at least {minimum} are required")
    return df.select(*[df[cols[i]].cast("string").alias(alias) for i, alias in positions.items()])
