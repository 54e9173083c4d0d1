"""Clickstream queries: parse, validate, deduplicate and aggregate web events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import arrival, companions, metrics
from tidemark.operators.dedup import first_by_arrival
from tidemark.operators.envelope import bronze, distinct_messages, peek
from tidemark.operators.events import (
    events_from_messages,
    legacy_invalid_events as _legacy_invalid,
    legacy_valid_events as _legacy_valid,
    silver_columns,
    unrouted_events as _unrouted,
    validate_events,
    with_event_time,
)
from tidemark.schemas import ARRIVAL, COORDINATES
from tidemark.session import configure
from tidemark.sources.messages import EVENT_MESSAGES, read_messages

QUARANTINE_COLUMNS = [
    "topic", "partition", "offset", "raw_event", "event_id", "user_id", "session_id",
    "event_time", "event_type", "product_id", "amount", "event_date", "failed_rules",
]
LEGACY_COLUMNS = [
    "topic", "partition", "offset", "event_id", "user_id", "session_id", "event_time",
    "event_type", "product_id", "amount", "event_date",
]


# ---- building blocks -------------------------------------------------------------------

def parsed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per input message: coordinates, payload, typed fields, ``event_ts``, ``event_date``."""
    configure(spark)
    return with_event_time(events_from_messages(read_messages(spark, tables_dir, EVENT_MESSAGES, for_parsing=True)))


def validated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_events(parsed_events(spark, tables_dir))


def silver_from_validated(validated: DataFrame) -> DataFrame:
    """Valid messages, one per (event_id, event time); copies of a key are interchangeable."""
    valid = validated.where("is_valid").select(
        "event_id", "user_id", "session_id", "event_ts", "event_time", "event_type",
        "product_id", "amount", "event_date",
    )
    return silver_columns(valid.dropDuplicates(["event_id", "event_ts"]))


def silver_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver clickstream rows as one batch (equal to a one-trigger streaming run)."""
    return silver_from_validated(validated_events(spark, tables_dir))


def quarantine_from_validated(validated: DataFrame) -> DataFrame:
    rejected = validated.where(~F.col("is_valid"))
    one_each = distinct_messages(rejected)
    return one_each.drop("event_time").withColumnRenamed("event_ts", "event_time").select(
        *QUARANTINE_COLUMNS
    )


def valid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages before deduplication, one per coordinate (narrow columns only)."""
    valid = validated_events(spark, tables_dir).where("is_valid")
    narrow = valid.select(*COORDINATES, "timestamp", "event_id", F.col("event_ts").alias("event_time"),
                          "event_date")
    return distinct_messages(narrow)


def _legacy_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parsed_events(spark, tables_dir)
    return parsed.drop("event_time").withColumnRenamed("event_ts", "event_time")


# ---- parsing and legacy behaviour ---------------------------------------------------

def event_payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_events(spark, tables_dir).select(
        *COORDINATES, "timestamp", "raw_event", "event_id", "user_id", "session_id", "event_time",
        "event_type", "product_id", "amount",
    )


def event_time_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_events(spark, tables_dir).select(
        *COORDINATES, "event_id", "event_time", "event_ts", "event_date"
    )


def bronze_user_peek(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User id text peeked from raw payloads without a payload schema."""
    landed = bronze(read_messages(spark, tables_dir, EVENT_MESSAGES, for_parsing=True))
    return landed.select(peek(landed, "raw_event", "user_id"), "partition", "offset")


def event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy dedup: one row per (event_id, event time) over all messages, valid or not,
    NULLs equal; the first copy by arrival is kept."""
    rows = parsed_events(spark, tables_dir).select(
        "event_id", "event_ts", "user_id", "session_id", "event_type", "product_id", "amount",
        "event_date", *COORDINATES, "timestamp",
    )
    kept = first_by_arrival(rows, ["event_id", "event_ts"])
    return kept.drop("timestamp")


def legacy_valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _legacy_valid(_legacy_rows(spark, tables_dir)).select(*LEGACY_COLUMNS)


def legacy_invalid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _legacy_invalid(_legacy_rows(spark, tables_dir)).select(*LEGACY_COLUMNS)


def unrouted_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _unrouted(_legacy_rows(spark, tables_dir)).select(*LEGACY_COLUMNS)


# ---- silver, quarantine and accounting -------------------------------------------------

def event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages, once per coordinate, with payload and failed rule names."""
    return quarantine_from_validated(validated_events(spark, tables_dir))


def event_rule_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    rejected = event_quarantine(spark, tables_dir)
    return (
        rejected.select("event_date", F.explode("failed_rules").alias("rule"))
        .groupBy("event_date", "rule")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )


def event_row_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row reconciling input with silver, quarantine and dropped duplicates.

    Rows are first collapsed per message coordinate (copies are identical, so any copy
    carries the verdict); every count then reads that narrow per-message table, whose shuffle
    Spark reuses, instead of expanding each input row once per distinct count.
    """
    v = validated_events(spark, tables_dir)
    per_message = v.groupBy(*COORDINATES).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("is_valid").alias("_valid"),
        F.first("event_id").alias("event_id"),
        F.first("event_ts").alias("event_ts"),
    )
    messages = per_message.agg(
        F.sum("_rows").alias("input_rows"),
        F.count(F.lit(1)).alias("distinct_messages"),
        F.count(F.when(F.col("_valid"), F.lit(1))).alias("valid_messages"),
        F.count(F.when(~F.col("_valid"), F.lit(1))).alias("rejected"),
    )
    silver = (
        per_message.where("_valid").groupBy("event_id", "event_ts").agg(F.lit(1).alias("_k"))
        .agg(F.count(F.lit(1)).alias("silver_rows"))
    )
    counts = messages.withColumn("_one", F.lit(1)).join(F.broadcast(silver.withColumn("_one", F.lit(1))), "_one")
    return counts.select(
        F.col("input_rows").cast("long").alias("input_rows"),
        "distinct_messages",
        (F.col("input_rows") - F.col("distinct_messages")).cast("long").alias("replayed_rows"),
        "valid_messages",
        "silver_rows",
        (F.col("valid_messages") - F.col("silver_rows")).alias("duplicates"),
        F.lit(0).cast("long").alias("late"),
        "rejected",
    )


def event_type_daily_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = distinct_messages(parsed_events(spark, tables_dir).select(*COORDINATES, "event_date", "event_type"))
    return rows.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("messages"))


def reused_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = parsed_events(spark, tables_dir).where(F.col("event_id").isNotNull())
    one_each = distinct_messages(rows.select(*COORDINATES, "event_id", "event_ts"))
    grouped = one_each.groupBy("event_id").agg(
        F.count_distinct("event_ts").alias("times"),
        F.count(F.lit(1)).alias("messages"),
        F.min("event_ts").alias("first_time"),
        F.max("event_ts").alias("last_time"),
    )
    return grouped.where(F.col("times") >= 2)


# ---- arrival and lateness --------------------------------------------------------------

def late_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    late = arrival.late_messages(valid_messages(spark, tables_dir))
    return late.select(
        *COORDINATES, "event_id", "event_time", F.col("timestamp").alias("arrived"), "frontier",
        "lateness_seconds",
    )


def late_event_daily_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    framed = arrival.with_frontier(valid_messages(spark, tables_dir))
    lateness = (F.unix_micros("frontier") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    late = F.coalesce(lateness >= F.lit(120.0), F.lit(False))
    daily = framed.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("valid_messages"),
        F.count(F.when(late, F.lit(1))).alias("late_messages"),
        F.max(F.when(late, lateness)).alias("max_lateness_seconds"),
    )
    return daily.select(
        "event_date", "valid_messages", "late_messages",
        (F.col("late_messages") / F.col("valid_messages")).alias("late_share"),
        "max_lateness_seconds",
    )


def ingest_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = valid_messages(spark, tables_dir)
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    with_lag = msgs.withColumn("lag_seconds", lag)
    q = F.percentile_approx("lag_seconds", [0.5, 0.95, 0.99], 10000)
    daily = with_lag.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("messages"), q.alias("_q"), F.max("lag_seconds").alias("max_lag")
    )
    return daily.select(
        "event_date", "messages", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"), "max_lag",
    )


# ---- gold over silver ------------------------------------------------------------------

def daily_revenue_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily purchase count and revenue straight from raw messages, in one batch."""
    return metrics.daily_revenue(silver_events(spark, tables_dir))


def purchase_revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.purchase_revenue_by_product(silver_events(spark, tables_dir))


def user_purchase_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.user_purchase_spend(silver_events(spark, tables_dir))


def product_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.product_conversion_funnel(silver_events(spark, tables_dir))


def daily_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_top_products(silver_events(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_active_users(silver_events(spark, tables_dir))


def daily_active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_active_users_approx(silver_events(spark, tables_dir))


def user_sessions_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.user_sessions_exact(silver_events(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.session_summary(silver_events(spark, tables_dir))


def top_users_by_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_users_by_events(silver_events(spark, tables_dir))


def product_metrics_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.product_metrics(silver_events(spark, tables_dir))


def user_metrics_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.user_metrics(silver_events(spark, tables_dir))


def hourly_event_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.hourly_event_counts(silver_events(spark, tables_dir))


def daily_session_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's user sessions that contain a purchase."""
    return metrics.daily_session_conversion(silver_events(spark, tables_dir))


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.abandoned_carts(silver_events(spark, tables_dir))


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.user_retention_cohorts(silver_events(spark, tables_dir))


def products_seen_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.products_seen_together(silver_events(spark, tables_dir))


def daily_revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's purchase revenue was raised by events that arrived after the day closed."""
    valid = validated_events(spark, tables_dir).where("is_valid").select(
        "event_id", "event_ts", "event_type", "amount", "event_date", "timestamp", *COORDINATES)
    first = first_by_arrival(valid, ["event_id", "event_ts"], [*ARRIVAL, "topic"])
    return metrics.daily_revenue_restatement(first.where(F.col("event_type") == "purchase"))
