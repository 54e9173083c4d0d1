"""Fixed schemas: the broker envelope, the three payloads and the product dimension.

Payload schemas are applied on read; JSON schemas are never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Message envelope as delivered by the broker (Kafka source columns).
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

COORDINATES = ["topic", "partition", "offset"]
# Arrival order of messages: broker time, then partition, then offset.
ARRIVAL = ["timestamp", "partition", "offset"]

# Clickstream payload, typed on read (ids and time stay text).
EVENT_PAYLOAD = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("session_id", T.IntegerType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

# Payment payload, typed on read.
PAYMENT_PAYLOAD = T.StructType(
    [
        T.StructField("payment_id", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("payment_status", T.StringType()),
    ]
)

# Order payload: every field read as text so that bad values survive for review.
ORDER_FIELDS = ["order_id", "cust_id", "region", "product_id", "quantity", "amount"]
ORDER_PAYLOAD = T.StructType([T.StructField(name, T.StringType()) for name in ORDER_FIELDS])
ORDER_PAYLOAD_WITH_CHANNEL = T.StructType(
    ORDER_PAYLOAD.fields + [T.StructField("channel", T.StringType())]
)

PRODUCT_MASTER = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Bronze layer of events and payments: payload kept opaque as text.
BRONZE = T.StructType(
    [
        T.StructField("raw_event", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Silver clickstream rows.
SILVER_EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("session_id", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("event_date", T.DateType()),
    ]
)
SILVER_EVENT_COLUMNS = [f.name for f in SILVER_EVENT.fields]

# Raw order table: decoded key and payload, coordinates and load lineage.
RAW_ORDER = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("load_Time", T.StringType()),
        T.StructField("job_id", T.StringType()),
    ]
)
