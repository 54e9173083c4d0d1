"""Scans: message envelopes (batch or stream), layers and named tables."""

from tidemark.sources.layers import read_layer, read_table, stream_layer, stream_table
from tidemark.sources.messages import (
    kafka_options,
    read_messages,
    read_product_master,
    read_topic,
    stream_messages,
    table_path,
)

__all__ = [
    "kafka_options",
    "read_layer",
    "read_messages",
    "read_product_master",
    "read_table",
    "read_topic",
    "stream_layer",
    "stream_messages",
    "stream_table",
    "table_path",
]
