"""Payment jobs: topic -> payment bronze -> silver payments + quarantine.

Silver keeps one row per payment id, the first arrival across all micro-batches
(``keyed.first_arrival``); rejected messages are kept with the names of the rules they fail.
Both go to one file sink partitioned by ``status`` and ``payment_date``, committed together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.envelope import distinct_messages
from tidemark.operators.payments import parse_payments, validate_payments
from tidemark.plans.payments import PAYMENT_FIELDS, QUARANTINE_COLUMNS, SILVER_PAYMENT_COLUMNS
from tidemark.schemas import BRONZE, COORDINATES
from tidemark.session import configure
from tidemark.sources.layers import read_layer, stream_layer
from tidemark.streaming.keyed import first_arrival
from tidemark.streaming.runner import DRAIN, run

ROUTED_PAYMENTS = (
    "payment_id string, user_id int, amount double, payment_method string, payment_status string, paid_at timestamp,"
    " topic string, partition int, offset bigint, raw_value string, failed_rules array<string>, status string, payment_date date"
)
SILVER = "silver"
QUARANTINE = "quarantine"


def routed_payments(bronze_stream: DataFrame) -> DataFrame:
    validated = validate_payments(parse_payments(bronze_stream.withColumnRenamed("raw_event", "raw_value")))
    candidates = validated.where("is_valid").select(*PAYMENT_FIELDS, *COORDINATES, "timestamp")
    silver = first_arrival(candidates, ["payment_id"]).select(
        *PAYMENT_FIELDS,
        F.col("timestamp").alias("paid_at"),
        F.to_date("timestamp").alias("payment_date"),
        F.lit(SILVER).alias("status"),
    )
    rejected = validated.where(~F.col("is_valid")).select(*QUARANTINE_COLUMNS).withColumn(
        "status", F.lit(QUARANTINE)
    )
    return silver.unionByName(rejected, allowMissingColumns=True)


def route_payments(spark: SparkSession, bronze_layer: str, root: str, checkpoint: str,
                   trigger: str | None = DRAIN, max_files_per_trigger: int | None = None):
    """Stream payment bronze into silver payments and the payment quarantine under ``root``."""
    configure(spark)
    source = stream_layer(spark, bronze_layer, BRONZE, max_files_per_trigger)
    writer = (
        routed_payments(source)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("status", "payment_date")
    )
    return run(writer, checkpoint, trigger, path=root)


def read_payment_silver(spark: SparkSession, root: str) -> DataFrame:
    rows = read_layer(spark, root, ROUTED_PAYMENTS).where(F.col("status") == SILVER)
    return rows.select(*PAYMENT_FIELDS, "paid_at", "payment_date")


def read_payment_quarantine(spark: SparkSession, root: str) -> DataFrame:
    rows = read_layer(spark, root, ROUTED_PAYMENTS).where(F.col("status") == QUARANTINE).select(*QUARANTINE_COLUMNS)
    return distinct_messages(rows)


__all__ = ["SILVER_PAYMENT_COLUMNS", "read_payment_quarantine", "read_payment_silver", "route_payments"]
