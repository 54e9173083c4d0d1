"""Small envelope tables built inside tests.

Every payload here is made up for the tests: invented ids, users and amounts, plus
deliberately broken JSON to exercise the parsers.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

from tidemark.schemas import ENVELOPE, PRODUCT_MASTER

T0 = dt.datetime(2026, 3, 5, 10, 0, 0, tzinfo=dt.timezone.utc)


def event(event_id="e1", user_id=1, session_id=100, event_time="2026-03-05T09:59:58.000001+00:00",
          event_type="view", product_id="P1", amount=10.5, **extra) -> str:
    payload = {"event_id": event_id, "user_id": user_id, "session_id": session_id, "event_time": event_time,
               "event_type": event_type, "product_id": product_id, "amount": amount}
    payload.update(extra)
    return json.dumps({k: v for k, v in payload.items() if v is not _ABSENT})


def order(order_id="1", cust_id="1001", region="US", product_id="P001", quantity=2, amount=100) -> str:
    payload = {"order_id": order_id, "cust_id": cust_id, "region": region, "product_id": product_id,
               "quantity": quantity, "amount": amount}
    return json.dumps({k: v for k, v in payload.items() if v is not _ABSENT})


class _Absent:
    pass


_ABSENT = _Absent()
ABSENT = _ABSENT


def envelopes(payloads, topic="web-events", keys=None, start=T0, step_seconds=1, coords=None):
    """Envelope rows: payload i arrives at ``start + i*step`` at partition 0, offset i."""
    rows = []
    for i, payload in enumerate(payloads):
        partition, offset = coords[i] if coords else (0, i)
        ts = start + dt.timedelta(seconds=i * step_seconds)
        value = None if payload is None else payload.encode("utf-8")
        key = None if not keys or keys[i] is None else keys[i].encode("utf-8")
        rows.append((key, value, topic, partition, offset, ts))
    return rows


def write_tables(spark: SparkSession, folder: str, events=None, payments=None, orders=None, master=None) -> str:
    """Write the given envelope rows (and product master ids) as a folder of message tables."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in (("event_messages", events), ("payment_messages", payments), ("order_messages", orders)):
        spark.createDataFrame(rows or [], ENVELOPE).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    master_rows = [(pid, f"name {pid}", "cat", 1.0, True, T0) for pid in (master or [])]
    spark.createDataFrame(master_rows, PRODUCT_MASTER).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/product_master.parquet"
    )
    return folder
