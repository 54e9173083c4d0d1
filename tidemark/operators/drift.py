"""What payloads really carry: members and value kinds, without a schema."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import COORDINATES

KINDS = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


class Members(list):
    """The members of one JSON object as pairs, repeated names included."""


def top_members(payload: bytes | None) -> list[dict[str, str]] | None:
    """Name and value kind of each top-level member, each combination once; None unless the payload is one JSON object.

    The bare tokens NaN and Infinity, which some producers send, are numbers."""
    try:
        parsed = json.loads((payload or b"").decode("utf-8", "replace"), object_pairs_hook=Members)
    except (ValueError, RecursionError):
        return None
    if not isinstance(parsed, Members):
        return None
    found = {(name, "object" if isinstance(value, Members) else KINDS[type(value)]) for name, value in parsed}
    return [{"member": name.encode("utf-8", "replace").decode(), "kind": kind} for name, kind in found]


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Per topic, member and value kind: how many messages carry it, their share, and when it was first and last seen.

    Only payloads that are exactly one JSON object count, each message once. Spark's JSON functions need the member names
    beforehand or keep one of several equal names, so the payloads are read in Python, a batch at a time.
    """
    kind = "array<struct<member: string, kind: string>>"

    @F.arrow_udf(kind)
    def members(payloads: pa.Array) -> pa.Array:
        return pa.array([top_members(p) for p in payloads.to_pylist()], pa.list_(pa.struct([("member", pa.string()), ("kind", pa.string())])))

    read = messages.select(*COORDINATES, "timestamp", members("value").alias("members"))
    objects = read.where(F.col("members").isNotNull()).dropDuplicates(COORDINATES)
    # a member without name and kind stands for the message itself
    every = F.array(F.lit(None).cast("struct<member: string, kind: string>"))
    counted = (objects.select("topic", "timestamp", F.explode(F.concat("members", every)).alias("m"))
               .groupBy("topic", "m.member", "m.kind")
               .agg(F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
    total = F.max(F.when(F.col("kind").isNull(), F.col("messages"))).over(Window.partitionBy("topic"))
    return counted.withColumn("share", F.col("messages") / total).where(F.col("kind").isNotNull()).select(
        "topic", "member", "kind", "messages", "share", "first_seen", "last_seen")
