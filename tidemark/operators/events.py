"""Clickstream transforms: payload parse, event time, validation rules and the legacy filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.convert import finite, iso_instant, utc_date
from tidemark.functions.payload import as_text, with_payload
from tidemark.functions.rules import Rule, all_pass, failed_rules
from tidemark.schemas import COORDINATES, EVENT_PAYLOAD, SILVER_EVENT_COLUMNS

# Event types accepted by validation, compared exactly (case- and space-sensitive).
EVENT_TYPES = ["view", "add_to_cart", "purchase"]
EVENT_FIELDS = [f.name for f in EVENT_PAYLOAD.fields]
LATENESS = "2 minutes"


def parse_events(df: DataFrame, text: str = "raw_event") -> DataFrame:
    """Add the seven typed payload fields parsed from ``text`` (bronze or decoded envelope)."""
    return with_payload(df, text, EVENT_PAYLOAD)


def events_from_messages(df: DataFrame) -> DataFrame:
    """Envelope rows -> coordinates, broker time, payload text and parsed fields."""
    decoded = df.select(*COORDINATES, "timestamp", as_text("value").alias("raw_event"))
    return parse_events(decoded)


def with_event_time(df: DataFrame, text: str = "event_time", instant: str = "event_ts",
                    date: str = "event_date") -> DataFrame:
    """UTC instant and UTC date of the ISO-8601 ``text``; bad text gives NULL, never an error.

    The instant comes from a one-row ``explode``, so that filters on it don't convert the text again."""
    return df.select("*", F.explode(F.array(iso_instant(text))).alias(instant)).withColumn(date, utc_date(instant))


def event_rules(instant: str = "event_ts") -> list[Rule]:
    """Validation rules of the silver layer, in reporting order."""
    return [
        Rule("event_id_present", F.col("event_id").isNotNull()),
        Rule("user_id_present", F.col("user_id").isNotNull()),
        Rule("amount_non_negative", finite("amount") & (F.col("amount") >= 0)),
        Rule("event_type_allowed", F.col("event_type").isin(EVENT_TYPES)),
        Rule("event_time_valid", F.col(instant).isNotNull()),
    ]


def validate_events(df: DataFrame, instant: str = "event_ts") -> DataFrame:
    """Add ``failed_rules`` (array, rule order) and ``is_valid``."""
    rules = event_rules(instant)
    return df.withColumns({"failed_rules": failed_rules(rules), "is_valid": all_pass(rules)})


def silver_columns(df: DataFrame, instant: str = "event_ts") -> DataFrame:
    """Project validated rows to the silver shape (``event_time`` is the parsed instant)."""
    renamed = df.drop("event_time").withColumnRenamed(instant, "event_time")
    return renamed.select(*SILVER_EVENT_COLUMNS)


# The legacy filters, kept exact with SQL three-valued logic: a NULL test drops the row.
def legacy_valid_condition():
    return (
        F.col("event_id").isNotNull()
        & F.col("user_id").isNotNull()
        & (F.col("amount") >= 0)
        & F.col("event_type").isin(EVENT_TYPES)
    )


def legacy_invalid_condition():
    return (
        F.col("event_id").isNull()
        | F.col("user_id").isNull()
        | (F.col("amount") < 0)
        | (F.col("event_type").isNotNull() & ~F.col("event_type").isin(EVENT_TYPES))
    )


def legacy_valid_events(df: DataFrame) -> DataFrame:
    """Rows the legacy valid filter keeps (NaN counts as the largest number, so it passes)."""
    return df.filter(legacy_valid_condition())


def legacy_invalid_events(df: DataFrame) -> DataFrame:
    """Rows the legacy invalid filter keeps; not the complement of the valid filter."""
    return df.filter(legacy_invalid_condition())


def unrouted_events(df: DataFrame) -> DataFrame:
    """Rows neither legacy filter keeps (NULL amount or NULL type on an otherwise good row)."""
    valid = F.coalesce(legacy_valid_condition(), F.lit(False))
    invalid = F.coalesce(legacy_invalid_condition(), F.lit(False))
    return df.filter(~valid & ~invalid)
