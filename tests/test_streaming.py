"""Multi-batch behaviour of the incremental jobs: lateness, cross-batch dedup, restart."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.builders import envelopes, order, write_tables
from tidemark.schemas import BRONZE, ENVELOPE
from tidemark.streaming import orders
from tidemark.operators.lookup import master_keys
from tidemark.sources.messages import read_product_master

UTC = dt.timezone.utc
UTC_DAY = dt.datetime(2026, 3, 5, tzinfo=UTC)


def _bronze_batch(spark, folder, batch, payloads):
    """Write one bronze file per batch (file streams pick them up one per trigger)."""
    rows = []
    for i, p in enumerate(payloads):
        ts = dt.datetime(2026, 3, 5, 11, 0, batch, tzinfo=UTC) + dt.timedelta(milliseconds=i)
        rows.append((p, "web-events", 0, batch * 100 + i, ts))
    spark.createDataFrame(rows, BRONZE).coalesce(1).write.mode("append").parquet(folder)
    # distinct modification times keep the file order stable
    newest = sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))
    for n, path in enumerate(newest):
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))


def _t(hms):
    return f"2026-03-05T{hms}Z"


def test_order_routing_first_arrival_wins_across_batches(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path / "tables"), master=["P001"])
    keys = master_keys(read_product_master(spark, tables))
    raw_path = str(tmp_path / "raw")
    raw_table = "raw_orders_routing_test"
    spark.sql(f"DROP TABLE IF EXISTS {raw_table}")
    first = envelopes([order("1", amount=10), order("1", amount=11), "junk"], topic="order-events")
    later = envelopes([order("1", amount=12), order("2"), "junk"], topic="order-events",
                      start=dt.datetime(2026, 3, 6, tzinfo=UTC), coords=[(0, 10), (0, 11), (0, 2)])
    root, cp = str(tmp_path / "routed"), str(tmp_path / "cp")
    source = str(tmp_path / "source")
    for n, batch in enumerate((first, later)):
        # new messages arrive in the landing job's source folder; the job restarts each time
        spark.createDataFrame(batch, ENVELOPE).coalesce(1).write.parquet(f"{source}/arrival={n}")
        stream = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true").parquet(source)
        orders.land_raw_orders(spark, stream, raw_table, raw_path, str(tmp_path / "cp_raw"), "job-1")
        orders.route_orders(spark, raw_table, keys, root, cp)
    got = sorted((r.order_id, r.amount) for r in orders.read_valid(spark, root).collect())
    assert got == [(1, 10.0), (2, 100.0)]
    # the replayed "junk" message (same coordinate) is rejected once
    assert orders.read_rejected(spark, root).count() == 1


def test_legacy_order_tables(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path / "tables"), master=["P001", "P002"])
    keys = master_keys(read_product_master(spark, tables))
    payloads = [order("5", product_id="P070"), order("5", product_id="P001"), order("X1"), order("Y2"),
                order("6"), order("7", product_id="P7"), order("8", product_id="P001", amount="ABC")]
    source = str(tmp_path / "source")
    spark.createDataFrame(envelopes(payloads, topic="order-events"), ENVELOPE).coalesce(1).write.parquet(source)
    raw_table = "raw_orders_legacy_test"
    spark.sql(f"DROP TABLE IF EXISTS {raw_table}")
    orders.land_raw_orders(spark, spark.readStream.schema(ENVELOPE).parquet(source), raw_table,
                           str(tmp_path / "raw"), str(tmp_path / "cp_raw"), "job-1")
    valid, invalid = str(tmp_path / "valid"), str(tmp_path / "invalid")
    orders.legacy_silver_orders(spark, raw_table, keys, valid, invalid,
                                (str(tmp_path / "cp_v"), str(tmp_path / "cp_i")), "silver-1")
    kept = sorted(((r.order_id, r.product_id) for r in spark.read.parquet(valid).collect()), key=repr)
    # order 5 is blocked by its first copy (unknown product); X1 and Y2 collapse to one NULL id
    assert kept == [(6, "P001"), (None, "P001")]
    bad = sorted(r.order_id for r in spark.read.parquet(invalid).collect())
    # a broken rule with an unknown product is invalid; a broken rule with a known product is not
    assert bad == ["7"]


def test_current_state_merges_runs_and_ignores_replays(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path / "tables"), master=["P001"])
    keys = master_keys(read_product_master(spark, tables))
    day1 = dt.datetime(2026, 3, 5, tzinfo=UTC)
    first = envelopes([order("1", amount=100), order("2", amount=5)], topic="order-events", start=day1)
    # a day later: order 1 republished with a new amount, a replay of order 2's message,
    # and a failing copy of order 1 that must change nothing
    later = envelopes([order("1", amount=120), order("1", amount="XYZ")], topic="order-events",
                      start=day1 + dt.timedelta(days=1), coords=[(0, 5), (0, 6)])
    later.append(first[1])
    source, raw_table = str(tmp_path / "source"), "raw_orders_state_test"
    spark.sql(f"DROP TABLE IF EXISTS {raw_table}")
    changes, cp = str(tmp_path / "current"), str(tmp_path / "cp_state")
    for n, batch in enumerate((first, later)):
        spark.createDataFrame(batch, ENVELOPE).coalesce(1).write.parquet(f"{source}/arrival={n}")
        stream = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true").parquet(source)
        orders.land_raw_orders(spark, stream, raw_table, str(tmp_path / "raw"), str(tmp_path / "cp_raw"), "job-1")
        orders.upsert_current_state(spark, raw_table, keys, changes, cp)
    state = {r.order_id: r for r in orders.read_current_state(spark, changes).collect()}
    assert state[1].amount == 120.0 and state[1].messages == 2
    assert state[1].first_seen < state[1].last_updated
    assert state[2].amount == 5.0 and state[2].messages == 1


def test_current_state_takes_messages_of_a_lagging_partition(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path / "tables"), master=["P001"])
    keys = master_keys(read_product_master(spark, tables))
    now = dt.datetime(2026, 3, 5, 12, tzinfo=UTC)
    first = envelopes([order("1", amount=100)], topic="order-events", start=now)
    lagging = envelopes([order("2", amount=7)], topic="order-events", start=now - dt.timedelta(hours=3), coords=[(1, 0)])
    source, raw_table = str(tmp_path / "source"), "raw_orders_lagging_test"
    spark.sql(f"DROP TABLE IF EXISTS {raw_table}")
    for n, batch in enumerate((first, lagging, first)):
        spark.createDataFrame(batch, ENVELOPE).coalesce(1).write.parquet(f"{source}/arrival={n}")
        stream = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true").parquet(source)
        orders.land_raw_orders(spark, stream, raw_table, str(tmp_path / "raw"), str(tmp_path / "cp_raw"), "job-1")
        orders.upsert_current_state(spark, raw_table, keys, str(tmp_path / "current"), str(tmp_path / "cp_state"))
    state = {r.order_id: (r.amount, r.messages) for r in orders.read_current_state(spark, str(tmp_path / "current")).collect()}
    assert state == {1: (100.0, 1), 2: (7.0, 1)}


def test_current_state_of_a_frequent_order_stays_small(spark, tmp_path):
    keys = master_keys(read_product_master(spark, write_tables(spark, str(tmp_path / "tables"), master=["P001"])))
    messages = envelopes([order("1", amount=k + 1) for k in range(3000)], topic="order-events", start=UTC_DAY)
    source, raw_table, cp = str(tmp_path / "source"), "raw_orders_frequent_test", str(tmp_path / "cp_state")
    spark.sql(f"DROP TABLE IF EXISTS {raw_table}")
    spark.createDataFrame(messages + messages[:50], ENVELOPE).write.parquet(source)
    orders.land_raw_orders(spark, spark.readStream.schema(ENVELOPE).parquet(source), raw_table, str(tmp_path / "raw"), str(tmp_path / "cp_raw"), "job-1")
    orders.upsert_current_state(spark, raw_table, keys, str(tmp_path / "current"), cp)
    assert [r.messages for r in orders.read_current_state(spark, str(tmp_path / "current")).collect()] == [3000]
    for operator in os.listdir(f"{cp}/state"):
        if operator.isdigit():
            state = spark.read.format("statestore").option("operatorId", operator).load(cp)
            assert state.agg(F.max(F.length(F.to_json("value")))).first()[0] < 1000


def test_jobs_without_a_valid_row_return_nothing(spark, tmp_path):
    from tidemark.streaming import jobs

    tables = write_tables(spark, str(tmp_path / "tables"), events=envelopes(["junk"]), payments=envelopes(["junk"], topic="payment-events"),
                          orders=envelopes(["junk"], topic="order-events"), master=["P001"])
    for job in (jobs.daily_revenue_snapshot, jobs.hourly_event_counts, jobs.payment_silver_routing, jobs.order_current_state_upsert,
                jobs.order_routing_valid_job, jobs.order_stream_to_gold_end_to_end):
        assert job(spark, tables).count() == 0, job.__name__


def test_interrupted_snapshot_leaves_the_last_one_readable(spark, tmp_path):
    from tidemark.streaming.batches import list_folders, read_listed

    folder = str(tmp_path / "snapshot")
    spark.range(3).write.parquet(f"{folder}/first")
    list_folders(spark, folder, ["first"])
    spark.range(5).write.parquet(f"{folder}/second")  # the job stopped before it listed this one
    assert read_listed(spark, folder, "id bigint").count() == 3


def test_named_table_gains_a_column_and_is_rebuilt(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path / "tables"), master=["P001"])
    keys = master_keys(read_product_master(spark, tables))
    raw_table, routed = "raw_orders_widened_test", "routed_orders_rebuilt_test"
    for name in (raw_table, routed):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    for n, added in enumerate(((), ("region_hint",))):
        rows = [(*r, "north") for r in envelopes([order(str(n + 1))], topic="order-events", coords=[(0, n)])]
        folder = str(tmp_path / "source")
        frame = spark.createDataFrame(rows, T.StructType([*ENVELOPE.fields, T.StructField("region_hint", T.StringType())]))
        frame.coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(frame.schema).parquet(folder)
        orders.land_raw_orders(spark, stream, raw_table, str(tmp_path / "raw"), str(tmp_path / "cp_raw"), "job-1", added=added)
    hints = {r.offset: r.region_hint for r in spark.read.table(raw_table).collect()}
    assert hints == {0: None, 1: "north"}
    old = str(tmp_path / "routed")
    orders.route_orders(spark, raw_table, keys, old, str(tmp_path / "cp"), table=routed)
    left = orders.rebuild_routed_orders(spark, raw_table, keys, routed, str(tmp_path / "new"), str(tmp_path / "cp_new"))
    assert left.endswith(old) and os.path.isdir(old)
    assert sorted(r.order_id for r in spark.read.table(routed).collect()) == [1, 2]
