"""Envelope-level transforms: decoding, lineage stamps, schema-free peeks, replay removal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.payload import as_text, parse_payload
from tidemark.schemas import COORDINATES

LOAD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def decode_envelope(df: DataFrame, payload_name: str = "raw_event", key_name: str | None = None,
                    added: tuple[str, ...] = ()) -> DataFrame:
    """Payload (and optionally key) as UTF-8 text, with coordinates and broker time.

    ``payload_name="raw_event"`` gives the bronze shape of events and payments; orders keep
    their key (``key_name="key"``) next to ``value``. ``added`` names further columns to keep.
    """
    columns = []
    if key_name:
        columns.append(as_text("key").alias(key_name))
    columns.append(as_text("value").alias(payload_name))
    columns += [F.col(c) for c in COORDINATES] + [F.col("timestamp"), *map(F.col, added)]
    return df.select(*columns)


def bronze(df: DataFrame) -> DataFrame:
    """Bronze rows of a topic: ``raw_event, topic, partition, offset, timestamp``."""
    return decode_envelope(df, "raw_event")


def _clock(now: dt.datetime | None) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def stamp(df: DataFrame, stage: str, job_id: str, now: dt.datetime | None = None) -> DataFrame:
    """Lineage columns.

    ``stage="raw"``: ``load_Time`` (text ``yyyy-MM-dd HH:mm:ss``) and ``job_id``.
    ``stage="silver"``: ``silver_load_Time`` (timestamp) and ``silver_job_id``.
    ``now`` pins the clock (tests, replays); by default the query's own clock is used.
    """
    if stage == "raw":
        return df.withColumns(
            {"load_Time": F.date_format(_clock(now), LOAD_TIME_FORMAT), "job_id": F.lit(job_id)}
        )
    if stage == "silver":
        return df.withColumns({"silver_load_Time": _clock(now), "silver_job_id": F.lit(job_id)})
    raise ValueError(f"unknown stage {stage!r}")


def peek(df: DataFrame, column: str, member: str, alias: str | None = None) -> Column:
    """Text of one top-level member of a JSON payload without a payload schema.

    A number gives its literal digits, a string its content; JSON null, an absent member or a
    payload that is not a complete JSON object gives NULL.
    """
    one = T.StructType([T.StructField(member, T.StringType())])
    (value,) = parse_payload(F.col(column), one)
    return value.alias(alias or member)


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message coordinate. Rows sharing ``(topic, partition, offset)`` are
    replayed copies of one message, so any copy may stand for it."""
    return df.dropDuplicates(COORDINATES)
