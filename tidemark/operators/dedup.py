"""Deduplication.

Batch: ``first_by_arrival`` keeps, per key, the row that arrived first (broker time, then
partition, then offset). It is an aggregation (``min`` over a struct led by the arrival
columns), so Spark combines rows map-side before the shuffle; a hot key (all malformed
payloads share a NULL key) never gathers its raw rows in one task, unlike a window rank.

Streaming: ``dedup_events`` bounds state with an event-time watermark; ``dedup_orders``
keeps keys for the whole input unless a horizon is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import ARRIVAL


def _pick(df: DataFrame, keys: list[str], order: list[str], agg) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = agg(F.struct(*[F.col(c) for c in order + rest])).alias("_pick")
    picked = df.groupBy(*keys).agg(packed)
    return picked.select(*keys, *[F.col("_pick").getField(c).alias(c) for c in order + rest]).select(
        *df.columns
    )


def first_by_arrival(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per ``keys`` (NULLs compare equal): the first by ``order`` (default arrival)."""
    return _pick(df, keys, order or ARRIVAL, F.min)


def dedup_events(sdf: DataFrame, time_column: str = "event_time", delay: str = "2 minutes",
                 untimed_by: list[str] | None = None) -> DataFrame:
    """Streaming dedup on ``(event_id, event time)`` with an event-time watermark.

    The same id at another time is another event. Rows older than the watermark are dropped
    as late; state for a key is released once the watermark passes its time.

    Rows without a time are never late. By default they share the NULL time, and their keys are kept. With ``untimed_by``
    they are told apart by those columns, which are NULL in rows with a time, and released with the next watermark.
    """
    timed, keys = sdf.withWatermark(time_column, delay), ["event_id", time_column]
    return timed.dropDuplicatesWithinWatermark([*keys, *untimed_by]) if untimed_by else timed.dropDuplicates(keys)


def dedup_orders(df: DataFrame, key: str = "order_id", horizon: str | None = None,
                 time_column: str = "silver_load_Time") -> DataFrame:
    """Dedup on the converted order id.

    Without a horizon every key is remembered for the whole input (state grows with the
    number of orders). With ``horizon`` (streaming only) a key is remembered for that long
    after ``time_column`` and then released.
    """
    if horizon is None:
        return df.dropDuplicates([key])
    return df.withWatermark(time_column, horizon).dropDuplicatesWithinWatermark([key])
