"""A clickstream deployment: all layers derived from one bronze layer, rebuilt and replaced together.

Silver with quarantine, the gold snapshots and all their checkpoints lie in one folder, a generation. The
deployment's folder list names the generation in use. A rebuild fills a new generation from the whole of bronze while
readers stay with the old one, then one change of the list switches all layers at once. A rebuild that stops
halfway changes nothing; bronze is only read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import metrics
from tidemark.streaming import clickstream
from tidemark.streaming.batches import list_folders, listed_folders

SNAPSHOTS = {
    "daily_revenue": metrics.daily_revenue,
    "product_metrics": metrics.product_metrics,
    "user_metrics": metrics.user_metrics,
}


def events_folder(generation: str) -> str:
    return f"{generation}/events"


def events_checkpoint(generation: str) -> str:
    return f"{generation}/checkpoints/events"


def current_generation(spark: SparkSession, home: str) -> str | None:
    """The generation that readers use now."""
    folders = listed_folders(spark, home)
    return f"{home}/{folders[0]}" if folders else None


def refresh(spark: SparkSession, bronze_layer: str, generation: str) -> None:
    """Bring all layers of a generation up to date with bronze, each from its own checkpoint."""
    clickstream.refine_events(spark, bronze_layer, events_folder(generation), events_checkpoint(generation))
    for name, metric in SNAPSHOTS.items():
        clickstream.maintain_snapshot(spark, events_folder(generation), metric, f"{generation}/gold/{name}", f"{generation}/checkpoints/{name}")


def rebuild(spark: SparkSession, bronze_layer: str, home: str) -> str | None:
    """Derive all layers anew and switch readers to them; returns the generation that was in use.

    A new generation has no watermark yet and takes all of bronze in one trigger, so no event counts as late. The old
    generation belongs to its owner, who may remove it once no reader is still using it. Jobs go on with
    :func:`refresh` on the current generation.
    """
    old = current_generation(spark, home)
    new = f"generation-{uuid.uuid4().hex}"
    refresh(spark, bronze_layer, f"{home}/{new}")
    list_folders(spark, home, [new])
    return old


def read_snapshot(spark: SparkSession, generation: str, name: str) -> DataFrame:
    return clickstream.read_snapshot(spark, f"{generation}/gold/{name}", SNAPSHOTS[name])


def daily_contents(spark: SparkSession, generation: str) -> DataFrame:
    """Per event date what a generation holds: silver events, rejected messages, purchases and revenue."""
    silver = clickstream.read_silver(spark, events_folder(generation)).groupBy("event_date").agg(F.count("*").alias("silver_events"))
    rejected = clickstream.read_quarantine(spark, events_folder(generation)).groupBy("event_date").agg(F.count("*").alias("rejected"))
    revenue = read_snapshot(spark, generation, "daily_revenue")
    counts = (silver.unionByName(rejected, allowMissingColumns=True).groupBy("event_date")
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("silver_events", "rejected")]))
    return counts.join(revenue, "event_date", "left").select(
        "event_date", "silver_events", "rejected", F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
