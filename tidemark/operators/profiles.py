"""Profiles of landed messages and of the product master: completeness, replays, resends,
repeated ids and key quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.convert import strict_int
from tidemark.schemas import COORDINATES

MASTER_KEY_FORM = r"^P[0-9]{3}\z"


def partition_offset_coverage(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): distinct offsets, range, gaps, replayed rows and time range.

    Offsets are first collapsed per coordinate (partial aggregation keeps replayed copies
    from travelling), then summarised per partition.
    """
    per_offset = messages.groupBy(*COORDINATES).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    summary = per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("_rows").alias("_rows"),
        F.min("_first").alias("first_arrival"),
        F.max("_last").alias("last_arrival"),
    )
    return summary.select(
        "topic",
        "partition",
        "messages",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        (F.col("_rows") - F.col("messages")).alias("replayed_rows"),
        "first_arrival",
        "last_arrival",
    )


def replayed_message_copies(messages: DataFrame) -> DataFrame:
    """Coordinates landed more than once, and whether all copies agree (NULLs equal)."""
    content = F.struct(F.col("key"), F.col("value"), F.col("timestamp"))
    grouped = messages.groupBy(*COORDINATES).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(content).alias("_lo"),
        F.max(content).alias("_hi"),
    )
    return grouped.where(F.col("copies") > 1).select(
        *COORDINATES, "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


def resent_payloads(messages: DataFrame) -> DataFrame:
    """Identical payloads (byte for byte) delivered under more than one coordinate.

    One grouping by (topic, payload) with a distinct count of coordinates: Spark plans it as a
    partial aggregation on (topic, payload, coordinate), so replayed copies collapse map-side
    and payloads cross the network once.
    """
    grouped = messages.where(F.col("value").isNotNull()).groupBy("topic", "value").agg(
        F.count_distinct(F.struct("partition", "offset")).alias("copies"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )
    span = (F.unix_micros("last_arrival") - F.unix_micros("first_arrival")) / F.lit(1_000_000.0)
    return grouped.where(F.col("copies") > 1).select(
        "topic",
        F.col("value").cast("string").alias("payload"),
        "copies",
        "first_arrival",
        "last_arrival",
        span.alias("span_seconds"),
    )


def order_id_duplicate_profile(parsed_orders: DataFrame) -> DataFrame:
    """One row: rows, distinct coordinates, NULL ids, distinct id texts and distinct int ids."""
    coords = F.struct(*[F.col(c) for c in COORDINATES])
    return parsed_orders.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_distinct(coords).alias("distinct_messages"),
        F.count(F.when(F.col("order_id").isNull(), F.lit(1))).alias("null_order_ids"),
        F.count_distinct("order_id").alias("distinct_order_texts"),
        F.count_distinct(strict_int("order_id")).alias("distinct_order_ids"),
    )


def master_key_profile(master: DataFrame) -> DataFrame:
    """Master keys that repeat or are not ``P`` + three ASCII digits."""
    version = F.struct("product_name", "category", "list_price", "is_active", "updated_at")
    grouped = master.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        # distinct over a struct counts NULL fields as equal values
        F.count_distinct(version).alias("distinct_versions"),
    )
    well_formed = F.col("product_id").rlike(MASTER_KEY_FORM)
    return grouped.withColumn("well_formed", well_formed).where(
        (F.col("rows") > 1) | ~F.col("well_formed")
    ).select("product_id", "rows", "well_formed", "distinct_versions")
