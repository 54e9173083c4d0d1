"""Queries over all three topics together: decoding, landing completeness, replays, resends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.payload import as_text
from tidemark.operators import drift, profiles
from tidemark.schemas import COORDINATES
from tidemark.session import configure
from tidemark.sources.messages import EVENT_MESSAGES, ORDER_MESSAGES, PAYMENT_MESSAGES, read_messages

TOPIC_TABLES = [EVENT_MESSAGES, PAYMENT_MESSAGES, ORDER_MESSAGES]


def all_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    frames = [read_messages(spark, tables_dir, name) for name in TOPIC_TABLES]
    return reduce(DataFrame.unionByName, frames)


def message_envelope_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_messages(spark, tables_dir).select(
        *COORDINATES, "timestamp", as_text("key").alias("key_text"), as_text("value").alias("payload")
    )


def partition_offset_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.partition_offset_coverage(all_messages(spark, tables_dir))


def replayed_message_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.replayed_message_copies(all_messages(spark, tables_dir))


def resent_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.resent_payloads(all_messages(spark, tables_dir))


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return drift.payload_schema_drift(reduce(DataFrame.unionByName, [
        read_messages(spark, tables_dir, name, for_parsing=True) for name in TOPIC_TABLES]))
