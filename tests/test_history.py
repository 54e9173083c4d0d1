"""Layers that are completed, rebuilt or read back as of a past time."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.builders import envelopes, event, order, write_tables
from tests.test_streaming import _bronze_batch
from tidemark.operators.history import as_of, versions
from tidemark.operators.lookup import master_keys
from tidemark.schemas import ENVELOPE
from tidemark.sources.messages import read_product_master
from tidemark.streaming import deployment, orders

DAY = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def test_rebuild_replaces_all_layers_at_once(spark, tmp_path, monkeypatch):
    bronze, home = str(tmp_path / "bronze"), str(tmp_path / "derived")
    _bronze_batch(spark, bronze, 0, [event("a", event_time="2026-03-05T12:00:00Z", event_type="purchase", amount=3)])
    assert deployment.rebuild(spark, bronze, home) is None
    first = deployment.current_generation(spark, home)
    _bronze_batch(spark, bronze, 1, [event("b", event_time="2026-03-05T01:00:00Z"), "junk", event("c", event_time="2026-03-04T01:00:00Z", amount=-1)])
    with monkeypatch.context() as stopped:
        stopped.setitem(deployment.SNAPSHOTS, "user_metrics", lambda silver: silver.select("no such column"))
        with pytest.raises(Exception):
            deployment.rebuild(spark, bronze, home)
    assert deployment.current_generation(spark, home) == first
    assert [r.silver_events for r in deployment.daily_contents(spark, first).collect()] == [1]
    for _ in range(2):
        deployment.rebuild(spark, bronze, home)
        now = deployment.current_generation(spark, home)
        got = {str(r.event_date): tuple(r)[1:] for r in deployment.daily_contents(spark, now).collect()}
        assert got == {"2026-03-05": (2, 0, 1, 3.0), "2026-03-04": (0, 1, 0, 0.0), "None": (0, 1, 0, 0.0)}
        assert deployment.read_snapshot(spark, now, "user_metrics").first().total_events == 2


def plain_versions(rows):
    """Runs of equal amounts per key, from a list of (key, seconds, partition, offset, amount)."""
    result = {}
    for key, second, partition, offset, amount in sorted(set(rows), key=lambda r: r[:4]):
        runs = result.setdefault(key, [])
        if runs and runs[-1][0] == amount:
            runs[-1][2] += 1
        else:
            runs.append([amount, second, 1])
    return {(key, n + 1): (*run, runs[n + 1][1] if n + 1 < len(runs) else None)
            for key, runs in result.items() for n, run in enumerate(runs)}


def test_versions_equal_plain_runs(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1, 2, None]), rng.randint(0, 40), k % 3, k, rng.choice([1.0, 2.0, None])) for k in range(300)]
    rows += rows[:40]  # replayed copies
    frame = spark.createDataFrame([(k, a, DAY + dt.timedelta(seconds=s), "t", p, o) for k, s, p, o, a in rows],
                                  "id int, amount double, timestamp timestamp, topic string, partition int, offset bigint")
    got = versions(frame, "id", ["amount"])

    def second(column):
        return (F.unix_seconds(column) - int(DAY.timestamp())).alias(column)

    shown = {(r.id, r.version): (r.amount, r.valid_from, r.messages, r.valid_to)
             for r in got.select("id", "version", "amount", second("valid_from"), second("valid_to"), "messages").collect()}
    want = plain_versions([(-1 if k is None else k, *rest) for k, *rest in rows])
    assert shown == {(None if k == -1 else k, n): v for (k, n), v in want.items()}


def test_order_history_does_not_depend_on_arrival_in_runs(spark, tmp_path):
    keys = master_keys(read_product_master(spark, write_tables(spark, str(tmp_path / "tables"), master=["P001"])))
    sent = envelopes([order("1", amount=5), order("1", amount=7), order("1", amount=5), order("1", amount="XYZ"), order("1", amount=5), order("2")],
                     topic="order-events", start=DAY, step_seconds=60)
    results = []
    for name, runs in (("once", [sent]), ("late", [[sent[0], sent[2]], [sent[1], sent[5], sent[0]], [sent[3], sent[4]]])):
        source, table = str(tmp_path / name), f"raw_orders_history_{name}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        for n, batch in enumerate(runs):
            spark.createDataFrame(batch, ENVELOPE).coalesce(1).write.parquet(f"{source}/arrival={n}")
            stream = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true").parquet(source)
            orders.land_raw_orders(spark, stream, table, f"{source}-raw", f"{source}-cp-raw", "job-1")
            orders.land_passing_orders(spark, table, keys, f"{source}-passing", f"{source}-cp")
        history = orders.read_order_versions(spark, f"{source}-passing")
        results.append(sorted((r.order_id, r.version, r.amount, r.messages, r.valid_to is None) for r in history.collect()))
    assert results[0] == results[1] == [(1, 1, 5.0, 1, False), (1, 2, 7.0, 1, False), (1, 3, 5.0, 2, True), (2, 1, 100.0, 1, True)]
    past = as_of(history, DAY + dt.timedelta(seconds=90)).collect()
    assert [(r.order_id, r.amount) for r in past] == [(1, 7.0)]
