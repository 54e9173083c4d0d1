"""Order queries: text parse, conversions, the legacy filters, explicit routing and
order-level aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.convert import strict_int
from tidemark.operators import metrics
from tidemark.operators.dedup import first_by_arrival
from tidemark.operators.envelope import distinct_messages
from tidemark.operators.lookup import bounded_broadcast, keep_known, keep_unknown, mark_known, master_keys
from tidemark.operators.orders import (
    PRODUCT_FORMAT,
    coerce_orders,
    parse_orders,
    legacy_valid_orders as _legacy_valid_orders,
    suspect_orders as _suspect_orders,
    validate_orders,
)
from tidemark.operators.profiles import order_id_duplicate_profile as _duplicate_profile
from tidemark.operators.profiles import master_key_profile as _master_key_profile
from tidemark.functions.payload import as_text, is_json_object
from tidemark.schemas import COORDINATES, ORDER_FIELDS
from tidemark.session import configure
from tidemark.sources.messages import ORDER_MESSAGES, read_messages, read_product_master

ROUTED_COLUMNS = [
    "order_id", "customer_id", "region", "product_id", "quantity", "amount", "topic",
    "partition", "offset", "timestamp",
]
REJECTED_COLUMNS = [
    "topic", "partition", "offset", "raw_value", *ORDER_FIELDS, "failed_rules",
]


# ---- building blocks -------------------------------------------------------------------

def parse_order_envelopes(messages: DataFrame) -> DataFrame:
    """Envelope rows -> coordinates, broker time, key text, payload text and six text fields."""
    decoded = messages.select(
        *COORDINATES, "timestamp", as_text("key").alias("key_text"), as_text("value").alias("raw_value")
    )
    return parse_orders(decoded, "raw_value")


def parsed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return parse_order_envelopes(read_messages(spark, tables_dir, ORDER_MESSAGES, for_parsing=True))


def product_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return master_keys(read_product_master(spark, tables_dir))


def route_orders(parsed: DataFrame, keys: DataFrame) -> DataFrame:
    """Mark the master lookup, evaluate the routing rules (``failed_rules``, ``is_valid``)."""
    return validate_orders(mark_known(parsed, keys))


def routed_valid(routed: DataFrame) -> DataFrame:
    """Passing messages, converted, one per order id: the first arrival wins.

    Copies of a coordinate are identical, so deduplicating by order id also removes replays.
    """
    passing = coerce_orders(routed.where("is_valid"), in_place=True).select(*ROUTED_COLUMNS)
    return first_by_arrival(passing, ["order_id"])


def routed_rejected(routed: DataFrame) -> DataFrame:
    return distinct_messages(routed.where(~F.col("is_valid"))).select(*REJECTED_COLUMNS)


def passing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages passing every routing rule, converted, one per coordinate."""
    routed = route_orders(parsed_orders(spark, tables_dir), product_keys(spark, tables_dir))
    passing = coerce_orders(routed.where("is_valid"), in_place=True).select(*ROUTED_COLUMNS)
    return distinct_messages(passing)


# ---- parsing and conversions -----------------------------------------------------------

def order_payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_orders(spark, tables_dir).select(*COORDINATES, "timestamp", "key_text", *ORDER_FIELDS)


def order_field_coercion(spark: SparkSession, tables_dir: str) -> DataFrame:
    converted = coerce_orders(parsed_orders(spark, tables_dir), in_place=True)
    return converted.select(
        *COORDINATES, "order_id", "customer_id", "region", "product_id", "quantity", "amount"
    )


# ---- the legacy filters -------------------------------------------------------------

def legacy_valid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = _legacy_valid_orders(parsed_orders(spark, tables_dir))
    return kept.select(
        *COORDINATES, "timestamp", "order_id", "customer_id", "region", "product_id", "quantity", "amount"
    )


def suspect_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = _suspect_orders(parsed_orders(spark, tables_dir))
    return kept.select(*COORDINATES, *ORDER_FIELDS, "amount_num", "quantity_num")


def known_product_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy-valid orders whose product is in the master (semi join: never multiplied)."""
    return keep_known(legacy_valid_orders(spark, tables_dir), product_keys(spark, tables_dir)).select(
        *COORDINATES, "timestamp", "order_id", "customer_id", "region", "product_id", "quantity", "amount"
    )


def unknown_product_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose product is not in the master (anti join keeps NULL products)."""
    one_each = distinct_messages(parsed_orders(spark, tables_dir).select(*COORDINATES, "order_id", "product_id", "amount"))
    return keep_unknown(one_each, product_keys(spark, tables_dir)).select(
        *COORDINATES, "order_id", "product_id", "amount"
    )


def order_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy-valid orders, one per converted order id (NULL ids one group), first arrival."""
    return first_by_arrival(legacy_valid_orders(spark, tables_dir), ["order_id"])


def order_invalid_rows(parsed: DataFrame, keys: DataFrame) -> DataFrame:
    """Legacy invalid orders: a broken rule and a product missing from the master."""
    return keep_unknown(_suspect_orders(parsed), keys)


def order_valid_rows(parsed: DataFrame, keys: DataFrame) -> DataFrame:
    """Legacy valid orders: filter, dedup by converted id (first arrival), then lookup."""
    valid = _legacy_valid_orders(parsed)
    return keep_known(first_by_arrival(valid, ["order_id"]), keys)


# ---- explicit routing ------------------------------------------------------------------

def order_routing_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    routed = route_orders(parsed_orders(spark, tables_dir), product_keys(spark, tables_dir))
    return routed_valid(routed)


def order_routing_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    routed = route_orders(parsed_orders(spark, tables_dir), product_keys(spark, tables_dir))
    return routed_rejected(routed)


def order_row_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row reconciling input with routed valid orders, rejects and dropped duplicates.

    Collapses rows per message coordinate first (copies are identical), then counts from that
    narrow table; valid orders are the distinct converted ids among passing messages.
    """
    routed = route_orders(parsed_orders(spark, tables_dir), product_keys(spark, tables_dir))
    per_message = routed.groupBy(*COORDINATES).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("is_valid").alias("_valid"),
        F.first(strict_int("order_id")).alias("_order"),
    )
    messages = per_message.agg(
        F.sum("_rows").alias("input_rows"),
        F.count(F.lit(1)).alias("distinct_messages"),
        F.count(F.when(F.col("_valid"), F.lit(1))).alias("passing_messages"),
        F.count(F.when(~F.col("_valid"), F.lit(1))).alias("rejected"),
    )
    valid = (
        per_message.where("_valid").groupBy("_order").agg(F.lit(1).alias("_k"))
        .agg(F.count(F.lit(1)).alias("valid_orders"))
    )
    counts = messages.withColumn("_one", F.lit(1)).join(F.broadcast(valid.withColumn("_one", F.lit(1))), "_one")
    return counts.select(
        F.col("input_rows").cast("long").alias("input_rows"), "distinct_messages", "passing_messages",
        "valid_orders", (F.col("passing_messages") - F.col("valid_orders")).alias("duplicates"), "rejected",
    )


def order_rule_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    routed = route_orders(parsed_orders(spark, tables_dir), product_keys(spark, tables_dir))
    rejected = distinct_messages(routed.where(~F.col("is_valid")).select(*COORDINATES, "timestamp", "failed_rules"))
    return (
        rejected.select(F.to_date("timestamp").alias("arrival_date"), F.explode("failed_rules").alias("rule"))
        .groupBy("arrival_date", "rule")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )


def order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose passing messages disagree in content: first and latest amount/quantity."""
    passing = passing_messages(spark, tables_dir)
    version = F.struct("customer_id", "region", "product_id", "quantity", "amount")
    first = F.min(F.struct("timestamp", "partition", "offset", "amount", "quantity"))
    last = F.max(F.struct("timestamp", "partition", "offset", "amount", "quantity"))
    grouped = passing.groupBy("order_id").agg(
        F.count_distinct(version).alias("versions"), first.alias("_f"), last.alias("_l")
    )
    return grouped.where(F.col("versions") >= 2).select(
        "order_id", "versions",
        F.col("_f.amount").alias("first_amount"), F.col("_l.amount").alias("last_amount"),
        F.col("_f.quantity").alias("first_quantity"), F.col("_l.quantity").alias("last_quantity"),
    )


def current_state(passing: DataFrame) -> DataFrame:
    """Latest passing message per order id, with first/last arrival and message count."""
    fields = ["customer_id", "region", "product_id", "quantity", "amount"]
    grouped = passing.groupBy("order_id").agg(
        F.max(F.struct("timestamp", "partition", "offset", *fields)).alias("_latest"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_updated"),
        F.count(F.lit(1)).alias("messages"),
    )
    return grouped.select("order_id", *(f"_latest.{c}" for c in fields), "first_seen", "last_updated", "messages")


def order_current_state_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_state(passing_messages(spark, tables_dir))


# ---- profiles --------------------------------------------------------------------------

def order_id_duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _duplicate_profile(parsed_orders(spark, tables_dir))


def master_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _master_key_profile(read_product_master(spark, tables_dir))


def master_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed product ids that orders name but the master lacks, with their volume."""
    one_each = distinct_messages(
        parsed_orders(spark, tables_dir)
        .where(F.col("product_id").rlike(PRODUCT_FORMAT))
        .select(*COORDINATES, "timestamp", "order_id", "product_id")
    )
    missing = keep_unknown(one_each, product_keys(spark, tables_dir))
    return missing.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("order_id").alias("order_ids"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )


def order_message_publish_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidemark.sinks.messages import to_order_messages

    parsed = parsed_orders(spark, tables_dir)
    objects = parsed.where(is_json_object(F.col("raw_value")))
    return to_order_messages(distinct_messages(objects.select(*COORDINATES, *ORDER_FIELDS)))


# ---- aggregates over routed valid orders -----------------------------------------------

def region_order_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.region_order_revenue(order_routing_valid(spark, tables_dir))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.customer_order_summary(order_routing_valid(spark, tables_dir))


def product_order_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    categories = bounded_broadcast(metrics.latest_category(read_product_master(spark, tables_dir)))
    return metrics.product_order_volume(order_routing_valid(spark, tables_dir), categories)


def order_amount_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.amount_quantiles(order_routing_valid(spark, tables_dir), "region", "amount", "orders")
