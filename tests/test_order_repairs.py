"""Repaired orders, sales channels and compaction over several runs of the order jobs."""

import datetime as dt

from tests.builders import envelopes, order, write_tables
from tidemark.operators.lookup import master_keys
from tidemark.operators.metrics import channel_order_revenue
from tidemark.schemas import ENVELOPE
from tidemark.sources.layers import stream_layer
from tidemark.sources.messages import read_product_master
from tidemark.streaming import orders

DAY = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


class Shop:
    """A source folder of order messages and the jobs that read it."""

    def __init__(self, spark, folder, name):
        self.spark, self.folder, self.raw, self.routed = spark, str(folder), f"raw_orders_{name}", f"routed_orders_{name}"
        for table in (self.raw, self.routed):
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.keys = master_keys(read_product_master(spark, write_tables(spark, f"{folder}/tables", master=["P001"])))
        self.sent = 0

    def deliver(self, *payloads):
        coords = [(0, self.sent + k) for k in range(len(payloads))]
        start = DAY + dt.timedelta(hours=self.sent)
        self.sent += len(payloads)
        self.spark.createDataFrame(envelopes(payloads, "order-events", start=start, coords=coords), ENVELOPE).coalesce(1).write.mode("append").parquet(f"{self.folder}/source")
        self.land()

    def land(self):
        orders.land_raw_orders(self.spark, stream_layer(self.spark, f"{self.folder}/source", ENVELOPE), self.raw, f"{self.folder}/raw", f"{self.folder}/cp_raw", "job-1")

    def route(self, **settings):
        orders.route_orders(self.spark, self.raw, self.keys, f"{self.folder}/routed", f"{self.folder}/cp_routed", table=self.routed, **settings)


def test_routed_table_gains_the_channel(spark, tmp_path):
    shop = Shop(spark, tmp_path, "channel_test")
    shop.deliver(order("1"), order("2"))
    shop.route()
    web = order("3", quantity=4)[:-1] + ', "channel": "web"}'
    shop.deliver(web, order("1")[:-1] + ', "channel": "app"}', order("5")[:-1] + ', "channel": null}')
    shop.route(channel=True)
    table = spark.read.table(shop.routed).where("status = 'valid'")
    assert {r.order_id: r.channel for r in table.collect()} == {1: None, 2: None, 3: "web", 5: None}
    assert {r.channel: (r.orders, r.units, r.revenue) for r in channel_order_revenue(table).collect()} == {None: (3, 6, 300.0), "web": (1, 4, 100.0)}


def test_compaction_changes_no_row(spark, tmp_path):
    shop, state = Shop(spark, tmp_path, "compaction_test"), str(tmp_path / "state")

    def rows(frame):
        return sorted((r.order_id, r.amount, r.messages) for r in frame.collect())

    def update(*payloads):
        shop.deliver(*payloads)
        orders.upsert_current_state(spark, shop.raw, shop.keys, state, f"{tmp_path}/cp_state")

    update(order("1", amount=1), order("2", amount=2))
    update(order("1", amount=3))
    before = rows(orders.read_current_state(spark, state))
    assert len(orders.compact_current_state(spark, state)) == 2
    assert orders.compact_current_state(spark, state) == []
    assert rows(orders.read_current_state(spark, state)) == rows(orders.stored_current_state(spark, state)) == before == [(1, 3.0, 2), (2, 2.0, 1)]
    update(order("2", amount=5), order("3", amount=4))
    assert rows(orders.read_current_state(spark, state)) == [(1, 3.0, 2), (2, 5.0, 2), (3, 4.0, 1)]
