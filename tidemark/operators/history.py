"""Versions of keyed records with the times between which each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import COORDINATES


def versions(messages: DataFrame, key: str, content: list[str], time: str = "timestamp") -> DataFrame:
    """One row per version: a longest run of successive messages of ``key`` that agree in ``content``.

    Messages follow each other by ``time``, then partition, offset and topic; replayed copies of a message count once. Returns
    ``key``, ``version`` (from 1), ``content``, ``valid_from``, ``valid_to`` (NULL for the last version) and ``messages``. The result
    follows from the set of messages alone, whatever order they are stored or landed in. One shuffle by ``key`` serves all steps.
    """
    own = messages.select(key, *content, time, *COORDINATES).repartition(key).dropDuplicates([key, *COORDINATES])
    order = Window.partitionBy(key).orderBy(time, "partition", "offset", "topic")
    state = F.struct(*content)
    changed = own.withColumn("_changed", (~state.eqNullSafe(F.lag(state).over(order))).cast("bigint"))
    numbered = changed.withColumn("version", F.sum("_changed").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy(key, "version").agg(
        *[F.any_value(c).alias(c) for c in content], F.min(time).alias("valid_from"), F.count("*").alias("messages"))
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("version"))
    return runs.select(key, "version", *content, "valid_from", following.alias("valid_to"), "messages")


def as_of(history: DataFrame, instant) -> DataFrame:
    """The version of each key that was valid at ``instant``; of versions that began at the same time, the last."""
    at = F.lit(instant).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
