"""Arrival-order analysis: the event-time frontier each message meets when it arrives.

The frontier of a message is the largest event time among messages that arrived strictly
before it (arrival order: broker time, partition, offset, topic - unique per message). It is
a running maximum over the whole stream, computed with ``ordering.running_max_before``:
range partitioning on the arrival order, a running maximum inside each partition and the
maximum carried in from earlier partitions. No task ever holds more than one range split,
however bursty arrivals are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import running_max_before

ARRIVAL_ORDER = ["timestamp", "partition", "offset", "topic"]


def with_frontier(messages: DataFrame, time_column: str = "event_time") -> DataFrame:
    """Add ``frontier``: the largest ``time_column`` among messages that arrived earlier."""
    return running_max_before(messages, [F.col(c).asc() for c in ARRIVAL_ORDER], time_column, "frontier")


def late_messages(messages: DataFrame, delay_seconds: int = 120, time_column: str = "event_time") -> DataFrame:
    """Messages whose event time is at least ``delay_seconds`` behind their frontier,
    with ``lateness_seconds`` (frontier minus event time, with fraction)."""
    framed = with_frontier(messages, time_column)
    lateness = (F.unix_micros("frontier") - F.unix_micros(time_column)) / F.lit(1_000_000.0)
    return framed.withColumn("lateness_seconds", lateness).where(
        F.col("lateness_seconds") >= F.lit(float(delay_seconds))
    )
