"""Complete incremental runs over a folder of message tables.

Each function takes ``(spark, tables_dir)``, runs the jobs it needs in drain-and-stop mode in
a fresh workspace below the session's checkpoint folder (``spark.checkpoint.dir``), and
returns what the last job wrote, read back from storage. Running a chain twice over the same
workspace adds nothing, because every stage resumes from its own checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import metrics
from tidemark.operators.dedup import dedup_orders
from tidemark.operators.envelope import stamp
from tidemark.operators.lookup import master_keys
from tidemark.operators.orders import coerce_orders, parse_orders, legacy_valid_condition
from tidemark.operators.ordering import number_rows
from tidemark.operators.events import LATENESS
from tidemark.plans.orders import order_message_publish_rows
from tidemark.schemas import BRONZE, COORDINATES, ENVELOPE
from tidemark.session import configure, ensure_checkpoint_dir, new_workspace
from tidemark.sources.layers import file_system, read_layer, stream_layer
from tidemark.sources.messages import (
    EVENT_MESSAGES,
    ORDER_MESSAGES,
    PAYMENT_MESSAGES,
    read_product_master,
    stream_messages,
)
from tidemark.sinks.messages import publish
from tidemark.streaming import clickstream, deployment, orders, payments, replay
from tidemark.streaming.batches import read_listed
from tidemark.streaming.runner import DRAIN, remove_own_folder, run

JOB_ID = "orders-load"
SILVER_JOB_ID = "orders-silver"


class Workspace:
    """Folders and table names of one run."""

    def __init__(self, spark: SparkSession, name: str):
        configure(spark)
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.root = new_workspace(spark, name)
        self.suffix = self.root.rsplit("-", 1)[-1]

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{name}_{self.suffix}"


def _messages(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A topic's messages as a stream, spread over the session's cores."""
    return stream_messages(spark, tables_dir, name, min_partitions=spark.sparkContext.defaultParallelism)


# ---- clickstream ---------------------------------------------------------------------------

def _event_layers(spark: SparkSession, tables_dir: str) -> Workspace:
    ws = Workspace(spark, "clickstream")
    clickstream.land_bronze(_messages(spark, tables_dir, EVENT_MESSAGES), ws.path("bronze"),
                            ws.checkpoint("bronze"))
    clickstream.refine_events(spark, ws.path("bronze"), ws.path("silver"), ws.checkpoint("silver"))
    return ws


def event_bronze_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, "event-bronze")
    clickstream.land_bronze(_messages(spark, tables_dir, EVENT_MESSAGES), ws.path("bronze"),
                            ws.checkpoint("bronze"))
    return read_layer(spark, ws.path("bronze"), BRONZE)


def payment_bronze_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, "payment-bronze")
    clickstream.land_bronze(_messages(spark, tables_dir, PAYMENT_MESSAGES), ws.path("bronze"),
                            ws.checkpoint("bronze"))
    return read_layer(spark, ws.path("bronze"), BRONZE)


def event_silver_refinement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clickstream.read_silver(spark, _event_layers(spark, tables_dir).path("silver"))


def event_quarantine_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clickstream.read_quarantine(spark, _event_layers(spark, tables_dir).path("silver"))


def event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events once per event id and time, before any validation."""
    ws = Workspace(spark, "event-dedup")
    clickstream.land_bronze(_messages(spark, tables_dir, EVENT_MESSAGES), ws.path("bronze"), ws.checkpoint("bronze"))
    clickstream.dedup_parsed_events(spark, ws.path("bronze"), ws.path("deduped"), ws.checkpoint("deduped"))
    return read_layer(spark, ws.path("deduped"), clickstream.DEDUPED_EVENTS)


def silver_date_range_read(spark: SparkSession, tables_dir: str, first_date: str | None = None,
                           last_date: str | None = None) -> DataFrame:
    """Silver rows of an inclusive UTC date range (open ends by default), read back from the
    date-partitioned layer with partition pruning."""
    ws = _event_layers(spark, tables_dir)
    return clickstream.read_silver(spark, ws.path("silver"), first_date, last_date)


def _snapshot(spark: SparkSession, tables_dir: str, metric, name: str) -> DataFrame:
    ws = _event_layers(spark, tables_dir)
    clickstream.maintain_snapshot(spark, ws.path("silver"), metric, ws.path(f"gold/{name}"),
                                  ws.checkpoint(f"gold_{name}"))
    return clickstream.read_snapshot(spark, ws.path(f"gold/{name}"), metric)


def daily_revenue_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _snapshot(spark, tables_dir, metrics.daily_revenue, "daily_revenue")


def product_metrics_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _snapshot(spark, tables_dir, metrics.product_metrics, "product_metrics")


def user_metrics_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _snapshot(spark, tables_dir, metrics.user_metrics, "user_metrics")


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed hourly windows appended by the streaming job; at the end of the input the
    windows still open (the watermark has not passed their end) are closed from silver."""
    ws = _event_layers(spark, tables_dir)
    clickstream.stream_hourly_event_counts(spark, ws.path("silver"), ws.path("gold/hourly"),
                                           ws.checkpoint("gold_hourly"))
    silver = clickstream.read_silver(spark, ws.path("silver"))
    emitted = read_layer(spark, ws.path("gold/hourly"), metrics.hourly_event_counts(silver).schema)
    newest = silver.agg(F.max("event_time")).first()[0]
    if newest is None:
        return emitted
    # windows that end after the final watermark are open; their rows begin less than an hour before it
    watermark = F.lit(newest) - F.expr(f"INTERVAL {LATENESS}")
    still_open = silver.where(F.col("event_time") >= F.date_trunc("hour", watermark))
    return emitted.unionByName(metrics.hourly_event_counts(still_open))


def clickstream_rebuild_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive all clickstream layers once, rebuild them from bronze, and show what the new ones hold per event date."""
    ws = Workspace(spark, "clickstream-rebuild")
    clickstream.land_bronze(_messages(spark, tables_dir, EVENT_MESSAGES), ws.path("bronze"), ws.checkpoint("bronze"))
    deployment.rebuild(spark, ws.path("bronze"), ws.path("derived"))
    remove_own_folder(spark, deployment.rebuild(spark, ws.path("bronze"), ws.path("derived")))
    return deployment.daily_contents(spark, deployment.current_generation(spark, ws.path("derived")))


# ---- orders --------------------------------------------------------------------------------

def _land_orders(spark: SparkSession, tables_dir: str, ws: Workspace,
                 now: dt.datetime | None = None) -> str:
    table = ws.table("orders_raw")
    orders.land_raw_orders(spark, _messages(spark, tables_dir, ORDER_MESSAGES), table,
                           ws.path("orders_raw"), ws.checkpoint("orders_raw"), JOB_ID, now=now)
    return table


def order_raw_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, "orders-raw")
    return spark.read.table(_land_orders(spark, tables_dir, ws))


def latest_raw_orders(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` newest raw rows (load time, then offset, descending), ranked 1..n."""
    ws = Workspace(spark, "orders-latest")
    raw = spark.read.table(_land_orders(spark, tables_dir, ws))
    order = [F.col("load_Time").desc(), F.col("offset").desc(), F.col("topic").asc(), F.col("partition").asc()]
    top = raw.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "key", "value", "topic", "partition", "offset", "timestamp", "load_Time", "job_id")


def _route(spark: SparkSession, tables_dir: str, ws: Workspace, raw_table: str) -> None:
    keys = master_keys(read_product_master(spark, tables_dir))
    orders.route_orders(spark, raw_table, keys, ws.path("orders_routed"), ws.checkpoint("orders_routing"),
                        table=ws.table("orders_routed"))


def order_routing_valid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, "orders-routing")
    _route(spark, tables_dir, ws, _land_orders(spark, tables_dir, ws))
    return orders.read_valid(spark, ws.path("orders_routed"))


def order_routing_rejected_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, "orders-routing")
    _route(spark, tables_dir, ws, _land_orders(spark, tables_dir, ws))
    return orders.read_rejected(spark, ws.path("orders_routed"))


def order_rebuild_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route once, then drop the routed table (valid and rejected rows) and its checkpoint
    together and replay all raw rows into a fresh table; the rebuilt valid rows are returned."""
    ws = Workspace(spark, "orders-rebuild")
    raw = _land_orders(spark, tables_dir, ws)
    _route(spark, tables_dir, ws, raw)
    spark.sql(f"DROP TABLE IF EXISTS {ws.table('orders_routed')}")
    remove_own_folder(spark, ws.path("orders_routed"))
    remove_own_folder(spark, ws.checkpoint("orders_routing"))
    _route(spark, tables_dir, ws, raw)
    return orders.read_valid(spark, ws.path("orders_routed"))


def rejected_order_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route all orders, then repair the rejects, publish them again and route those: the orders recovered so."""
    ws = Workspace(spark, "orders-replay")
    published = ws.path("orders_repaired")
    folder, fs = file_system(spark, published)
    fs.mkdirs(folder)  # the topic of repaired messages, empty at first

    def route_all() -> None:
        topics = _messages(spark, tables_dir, ORDER_MESSAGES).unionByName(stream_layer(spark, published, ENVELOPE))
        orders.land_raw_orders(spark, topics, ws.table("orders_raw"), ws.path("orders_raw"), ws.checkpoint("orders_raw"), JOB_ID)
        _route(spark, tables_dir, ws, ws.table("orders_raw"))

    route_all()
    replay.publish_repaired(spark, ws.path("orders_routed"), master_keys(read_product_master(spark, tables_dir)), published)
    route_all()
    return replay.recovered_orders(spark, ws.path("orders_routed"), published)


def _legacy_tables(spark: SparkSession, tables_dir: str, ws: Workspace) -> None:
    raw = _land_orders(spark, tables_dir, ws)
    keys = master_keys(read_product_master(spark, tables_dir))
    orders.legacy_silver_orders(
        spark, raw, keys, ws.path("orders_silver_valid"), ws.path("orders_silver_invalid"),
        (ws.checkpoint("orders_silver_valid"), ws.checkpoint("orders_silver_invalid")),
        SILVER_JOB_ID,
        tables=(ws.table("orders_silver_valid"), ws.table("orders_silver_invalid")),
    )


def order_valid_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, "orders-silver")
    _legacy_tables(spark, tables_dir, ws)
    return spark.read.table(ws.table("orders_silver_valid")).select(*orders.VALID_SILVER_COLUMNS)


def order_invalid_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, "orders-silver")
    _legacy_tables(spark, tables_dir, ws)
    return spark.read.table(ws.table("orders_silver_invalid")).select(*orders.INVALID_SILVER_COLUMNS)


def valid_orders_in_load_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = order_valid_silver(spark, tables_dir)
    order = [F.col("silver_load_Time").asc_nulls_first(), F.col("order_id").asc_nulls_first()]
    numbered = number_rows(valid, order, "seq")
    return numbered.select(
        "seq", "order_id", "product_id", "customer_id", "region", "quantity", "amount", "silver_load_Time"
    )


def order_current_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, "orders-state")
    raw = _land_orders(spark, tables_dir, ws)
    keys = master_keys(read_product_master(spark, tables_dir))
    orders.upsert_current_state(spark, raw, keys, ws.path("orders_current"), ws.checkpoint("orders_current"))
    return orders.read_current_state(spark, ws.path("orders_current"))


def order_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every order, with the times between which it was valid."""
    ws = Workspace(spark, "orders-history")
    raw = _land_orders(spark, tables_dir, ws)
    keys = master_keys(read_product_master(spark, tables_dir))
    orders.land_passing_orders(spark, raw, keys, ws.path("orders_passing"), ws.checkpoint("orders_passing"))
    return orders.read_order_versions(spark, ws.path("orders_passing"))


def order_dedup_within_horizon(spark: SparkSession, tables_dir: str, horizon: str = "1 hour") -> DataFrame:
    """Legacy-valid orders deduplicated on order id within ``horizon`` of their silver load
    time; keys older than the horizon are released from state."""
    ws = Workspace(spark, "orders-horizon")
    raw = _land_orders(spark, tables_dir, ws)
    parsed = coerce_orders(parse_orders(spark.readStream.table(raw), "value"), in_place=False)
    kept = parsed.where(legacy_valid_condition()).drop("amount_num", "quantity_num")
    converted = stamp(coerce_orders(kept, in_place=True), "silver", SILVER_JOB_ID)
    deduped = dedup_orders(converted, "order_id", horizon, "silver_load_Time").select(
        *COORDINATES, "timestamp", "order_id", "customer_id", "region", "product_id", "quantity", "amount",
        "silver_load_Time",
    )
    run(deduped.writeStream.format("parquet").outputMode("append"), ws.checkpoint("horizon"), DRAIN,
        path=ws.path("orders_horizon"))
    return read_layer(spark, ws.path("orders_horizon"), deduped.schema)


def order_message_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish parsed orders as envelope files and read their keys and payloads back."""
    ws = Workspace(spark, "orders-publish")
    publish(order_message_publish_rows(spark, tables_dir), "orders-parsed", ws.path("published"))
    return spark.read.schema(ENVELOPE).parquet(ws.path("published")).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def order_stream_to_gold_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages -> raw table -> routed valid orders -> per-region daily revenue snapshot, each
    stage incremental with its own checkpoint."""
    ws = Workspace(spark, "orders-gold")
    raw = _land_orders(spark, tables_dir, ws)
    _route(spark, tables_dir, ws, raw)
    valid_stream = stream_layer(spark, ws.path("orders_routed"), orders.ROUTED_ORDERS).where(
        F.col("status") == orders.VALID
    )
    revenue = metrics.region_order_revenue(valid_stream)
    clickstream.replace_snapshots(spark, revenue, ws.path("gold/region_revenue"), ws.checkpoint("gold_region_revenue"))
    return read_listed(spark, ws.path("gold/region_revenue"), revenue.schema)


# ---- payments ------------------------------------------------------------------------------

def payment_silver_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, "payments")
    clickstream.land_bronze(_messages(spark, tables_dir, PAYMENT_MESSAGES), ws.path("bronze"),
                            ws.checkpoint("bronze"))
    payments.route_payments(spark, ws.path("bronze"), ws.path("payments_routed"), ws.checkpoint("silver"))
    return payments.read_payment_silver(spark, ws.path("payments_routed"))
