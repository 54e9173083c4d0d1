"""Order jobs: keyed messages -> raw table -> valid / rejected tables -> gold.

* ``land_raw_orders``: drain-and-stop landing of decoded messages with load lineage into a
  named table, through Spark's file sink (exactly-once across restarts).
* ``route_orders``: explicit routing rules. The first arrival of each order id wins, across
  all micro-batches (``keyed.first_arrival``, a stateful operator); valid rows and rejects go
  to one file sink partitioned by ``status``, committed together.
* ``legacy_silver_orders``: the original valid / invalid tables, kept for comparison.
* ``upsert_current_state``: a current-state table per order id, kept in the state store and
  written as per-micro-batch change rows that are merged on read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.envelope import decode_envelope, distinct_messages, stamp
from tidemark.operators.history import versions
from tidemark.operators.lookup import keep_known, keep_unknown, mark_known
from tidemark.operators.orders import coerce_orders, parse_orders, legacy_valid_condition, suspect_condition, validate_orders
from tidemark.plans.orders import REJECTED_COLUMNS, ROUTED_COLUMNS
from tidemark.schemas import COORDINATES
from tidemark.session import configure
from tidemark.sources.layers import read_layer
from tidemark.streaming.batches import list_folders, listed_folders, read_listed, write_changes
from tidemark.streaming.keyed import first_arrival
from tidemark.streaming.runner import DRAIN, run, widen_table

VALID_SILVER_COLUMNS = [
    "product_id", "order_id", "customer_id", "region", "quantity", "amount", "load_Time",
    "raw_job_id", "silver_load_Time", "silver_job_id",
]
INVALID_SILVER_COLUMNS = [
    "product_id", "order_id", "cust_id", "region", "quantity", "amount", "load_Time", "job_id",
    "amount_num", "quantity_num",
]


def land_raw_orders(spark: SparkSession, messages: DataFrame, table: str, path: str,
                    checkpoint: str, job_id: str, trigger: str | None = DRAIN,
                    now: dt.datetime | None = None, added: tuple[str, ...] = ()):
    """Append decoded order messages (``key``, ``value`` text) with ``load_Time``/``job_id``.

    ``added`` names further columns of ``messages`` to land; an existing table gains them."""
    configure(spark)
    rows = stamp(decode_envelope(messages, "value", key_name="key", added=added), "raw", job_id, now)
    widen_table(spark, table, rows.schema)
    writer = rows.writeStream.format("parquet").outputMode("append")
    return run(writer, checkpoint, trigger, table=table, path=path)


def _parsed(raw: DataFrame, channel: bool = False) -> DataFrame:
    return parse_orders(raw.withColumnRenamed("value", "raw_value"), "raw_value", channel)


VALID = "valid"
REJECTED = "rejected"
# Rejected rows keep the payload texts; where a valid row holds the converted value under the
# same name, the text is stored under its own name in the shared table.
TEXT_NAMES = {"order_id": "order_id_text", "quantity": "quantity_text", "amount": "amount_text"}


ROUTED_ORDERS = (
    "order_id int, customer_id int, region string, product_id string, quantity int, amount double, topic string,"
    " partition int, offset bigint, timestamp timestamp, raw_value string, order_id_text string, cust_id string,"
    " quantity_text string, amount_text string, failed_rules array<string>, status string"
)


def routed_orders(raw_stream: DataFrame, keys: DataFrame, channel: bool = False) -> DataFrame:
    """Raw rows -> valid orders (first arrival per order id, ever) and rejects, with ``status``.

    The master lookup happens before deduplication. Rejects carry no state; a replayed
    landing batch can add a second copy of a reject, which ``read_rejected`` collapses.
    """
    routed = validate_orders(mark_known(_parsed(raw_stream, channel), keys))
    added = ["channel"] if channel else []
    passing = coerce_orders(routed.where("is_valid"), in_place=True).select(*ROUTED_COLUMNS, *added)
    valid = first_arrival(passing, ["order_id"]).withColumn("status", F.lit(VALID))
    rejected = routed.where(~F.col("is_valid")).select(
        *[F.col(c).alias(TEXT_NAMES.get(c, c)) for c in REJECTED_COLUMNS]
    ).withColumn("status", F.lit(REJECTED))
    return valid.unionByName(rejected, allowMissingColumns=True)


def route_orders(spark: SparkSession, raw_table: str, keys: DataFrame, root: str, checkpoint: str,
                 trigger: str | None = DRAIN, table: str | None = None, channel: bool = False,
                 state_partitions: int | None = None):
    """Stream the raw table through the routing rules into one table partitioned by
    ``status``: valid orders and rejects are committed together, once per trigger.

    A job restarted with ``channel`` also keeps each valid order's sales channel. The named table gains the
    column first, NULL in its older rows; the order ids that the job remembers stay as they are."""
    configure(spark)
    rows = routed_orders(spark.readStream.table(raw_table), keys, channel)
    if table:
        widen_table(spark, table, rows.schema)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("status")
    )
    if table:
        return run(writer, checkpoint, trigger, table=table, path=root, state_partitions=state_partitions)
    return run(writer, checkpoint, trigger, path=root, state_partitions=state_partitions)


def rebuild_routed_orders(spark: SparkSession, raw_table: str, keys: DataFrame, table: str, new_root: str,
                          new_checkpoint: str) -> str | None:
    """Route all raw rows again and let the named table show the result; returns the old folder.

    The rebuild writes to a new folder with a new checkpoint, so the old table stays readable until the new
    one is complete, and a failed rebuild changes nothing. The old folder and checkpoint belong to the caller,
    who may remove them afterwards; the routing job goes on with the new ones.
    """
    old = None
    if spark.catalog.tableExists(table):
        details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
        if details.get("Type") != "EXTERNAL":
            raise ValueError(f"{table} keeps its own files; dropping it would delete them")
        old = details.get("Location")
    route_orders(spark, raw_table, keys, new_root, new_checkpoint)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=new_root, source="parquet")
    return old


def read_valid(spark: SparkSession, root: str) -> DataFrame:
    """Committed valid orders (partition ``status=valid``)."""
    return read_layer(spark, root, ROUTED_ORDERS).where(F.col("status") == VALID).select(*ROUTED_COLUMNS)


def read_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Committed rejects, one row per message coordinate."""
    rows = read_layer(spark, root, ROUTED_ORDERS).where(F.col("status") == REJECTED).select(
        *[F.col(TEXT_NAMES.get(c, c)).alias(c) for c in REJECTED_COLUMNS]
    )
    return distinct_messages(rows)


def legacy_silver_orders(spark: SparkSession, raw_table: str, keys: DataFrame, valid_path: str,
                         invalid_path: str, checkpoints: tuple[str, str], job_id: str,
                         trigger: str | None = DRAIN, now: dt.datetime | None = None,
                         tables: tuple[str, str] | None = None):
    """The original valid and invalid order tables.

    Valid: legacy filter and conversions, dedup on the converted order id across all input
    (first arrival; NULL ids are one key), THEN the master lookup, so a first copy with an
    unknown product still blocks later copies. Invalid: a broken rule AND a product missing
    from the master.
    """
    configure(spark)
    raw = spark.readStream.table(raw_table)
    parsed = coerce_orders(_parsed(raw), in_place=False)
    kept = parsed.where(legacy_valid_condition()).drop("amount_num", "quantity_num")
    converted = coerce_orders(kept, in_place=True).withColumnRenamed("job_id", "raw_job_id")
    candidates = converted.select(
        "product_id", "order_id", "customer_id", "region", "quantity", "amount", "load_Time", "raw_job_id",
        *COORDINATES, "timestamp",
    )
    first = first_arrival(candidates, ["order_id"])
    valid = stamp(keep_known(first, keys), "silver", job_id, now).select(*VALID_SILVER_COLUMNS)
    valid_table, invalid_table = tables or (None, None)
    valid_query = run(valid.writeStream.format("parquet").outputMode("append"), checkpoints[0], trigger,
                      table=valid_table, path=valid_path)
    suspects = coerce_orders(_parsed(spark.readStream.table(raw_table)), in_place=False).where(
        suspect_condition()
    )
    invalid = keep_unknown(suspects, keys).select(*INVALID_SILVER_COLUMNS)
    invalid_query = run(
        invalid.writeStream.format("parquet").outputMode("append"), checkpoints[1], trigger,
        table=invalid_table, path=invalid_path,
    )
    return valid_query, invalid_query


STATE_FIELDS = ["customer_id", "region", "product_id", "quantity", "amount"]
CURRENT_STATE = (
    "order_id int, _latest struct<timestamp: timestamp, partition: int, offset: bigint, customer_id: int, region: string,"
    " product_id: string, quantity: int, amount: double>, first_seen timestamp, last_updated timestamp, messages bigint, batch_id bigint"
)


PASSING_ORDERS = (
    "order_id int, customer_id int, region string, product_id string, quantity int, amount double, topic string,"
    " partition int, offset bigint, timestamp timestamp"
)


def passing_orders(raw: DataFrame, keys: DataFrame) -> DataFrame:
    """Converted rows of every message that passes all routing rules, repeats included."""
    routed = validate_orders(mark_known(_parsed(raw), keys))
    return coerce_orders(routed.where("is_valid"), in_place=True).select(*ROUTED_COLUMNS)


def land_passing_orders(spark: SparkSession, raw_table: str, keys: DataFrame, layer: str, checkpoint: str,
                        trigger: str | None = DRAIN):
    """Append every passing order message to a layer of its own, from which ``read_order_versions`` derives the history."""
    configure(spark)
    rows = passing_orders(spark.readStream.table(raw_table), keys)
    return run(rows.writeStream.format("parquet").outputMode("append"), checkpoint, trigger, path=layer)


def read_order_versions(spark: SparkSession, layer: str) -> DataFrame:
    """Every version of every order with its validity times.

    Versions are derived when read, so a message that arrives late splits or joins versions as if it had come in time.
    A filter on ``order_id`` reaches the scan."""
    return versions(read_layer(spark, layer, PASSING_ORDERS), "order_id", STATE_FIELDS)


def current_state_updates(raw_stream: DataFrame, keys: DataFrame) -> DataFrame:
    """Per order id, the running current state, emitted for the keys a micro-batch changed.

    Replayed copies are dropped by their coordinates, each a small key of its own in the state
    store, so a frequent order id has no large state. Then messages are aggregated per order id:
    the latest by arrival, first and last arrival, and their number. A copy counts once whenever it
    comes, and no message is too late: topic partitions are read independently, so one may lag
    hours behind the others.
    """
    passing = passing_orders(raw_stream, keys)
    latest = F.struct("timestamp", "partition", "offset", *STATE_FIELDS)
    return distinct_messages(passing).groupBy("order_id").agg(
        F.max(latest).alias("_latest"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_updated"),
        F.count("*").alias("messages"),
    )


def upsert_current_state(spark: SparkSession, raw_table: str, keys: DataFrame, changes_path: str,
                         checkpoint: str, trigger: str | None = DRAIN, max_files_per_trigger: int | None = None,
                         state_partitions: int | None = None):
    """Merge each micro-batch into the keyed current-state table.

    The table is kept as change rows (merge on read): each micro-batch writes the new state of the
    order ids it touched to a folder of its own, replacing that folder if the batch is replayed, and
    ``read_current_state`` takes each order id's row from its latest batch. A trigger costs work
    in proportion to its own messages, not to the size of the table; ``compact_current_state`` merges the rows
    of many triggers. With a new checkpoint the table starts over.
    """
    configure(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), changes_path, checkpoint, batch_id)

    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    updates = current_state_updates(spark.readStream.options(**limit).table(raw_table), keys)
    return run(updates.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger, state_partitions=state_partitions)


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change row of each order id's latest batch."""
    record = F.struct(*[c for c in changes.columns if c != "order_id"])
    return changes.groupBy("order_id").agg(F.max_by(record, "batch_id").alias("_s")).select("order_id", "_s.*")


def compact_current_state(spark: SparkSession, changes_path: str) -> list[str]:
    """Merge all change rows into one folder with a row per order id, and let readers switch to it at once.

    Run it between triggers, not during one. Stopped halfway it changes nothing that readers see. Returns the folders it
    replaced: their owner may remove them once no reader is still using them.
    """
    replaced = listed_folders(spark, changes_path)
    if len(replaced) < 2:
        return []
    merged = f"{replaced[-1]}-merged"
    latest_changes(read_listed(spark, changes_path, CURRENT_STATE)).write.mode("overwrite").parquet(f"{changes_path}/{merged}")
    list_folders(spark, changes_path, [merged])
    return [f"{changes_path}/{name}" for name in replaced]


def read_current_state(spark: SparkSession, changes_path: str) -> DataFrame:
    return state_columns(latest_changes(read_listed(spark, changes_path, CURRENT_STATE)))


def stored_current_state(spark: SparkSession, changes_path: str) -> DataFrame:
    """The change rows as stored: right after a compaction, one per order id."""
    return state_columns(read_listed(spark, changes_path, CURRENT_STATE))


def state_columns(current: DataFrame) -> DataFrame:
    return current.select(
        "order_id", *[F.col(f"_latest.{c}").alias(c) for c in STATE_FIELDS], "first_seen", "last_updated",
        "messages",
    )


def land_typed_orders(spark: SparkSession, messages: DataFrame, path: str, checkpoint: str,
                      with_channel: bool, trigger: str | None = DRAIN):
    """Land order payload fields (as text) with coordinates into a typed raw layer.

    Restarting from the same checkpoint with ``with_channel=True`` widens the layer
    additively: new files carry ``channel``; files written before read it as NULL when the
    layer is read with the widened schema (``read_typed_orders``).
    """
    from tidemark.schemas import ORDER_PAYLOAD, ORDER_PAYLOAD_WITH_CHANNEL
    from tidemark.functions.payload import as_text, parse_payload

    schema = ORDER_PAYLOAD_WITH_CHANNEL if with_channel else ORDER_PAYLOAD
    rows = messages.select(*COORDINATES, *parse_payload(as_text("value"), schema))
    writer = rows.writeStream.format("parquet").outputMode("append")
    return run(writer, checkpoint, trigger, path=path)


def read_typed_orders(spark: SparkSession, path: str) -> DataFrame:
    """The typed raw layer under its widest schema; columns missing from old files are NULL."""
    from tidemark.schemas import ORDER_PAYLOAD_WITH_CHANNEL

    schema = T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            *ORDER_PAYLOAD_WITH_CHANNEL.fields,
        ]
    )
    return spark.read.schema(schema).parquet(path)
