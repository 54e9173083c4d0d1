"""Laws and accuracy bounds on the given tables (sf0.001 and the odd copy)."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import clickstream, orders


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_event_accounting_law(spark, folder):
    acc = clickstream.event_row_accounting(spark, folder).first()
    assert acc.distinct_messages == acc.silver_rows + acc.duplicates + acc.late + acc.rejected
    assert clickstream.event_quarantine(spark, folder).count() == acc.rejected
    assert clickstream.silver_events(spark, folder).count() == acc.silver_rows


def test_legacy_filters_cover_input(spark, folder):
    total = clickstream.event_payload_parse(spark, folder).count()
    parts = sum(q(spark, folder).count() for q in (
        clickstream.legacy_valid_events, clickstream.legacy_invalid_events, clickstream.unrouted_events))
    assert parts == total


def test_product_metrics_law(spark, folder):
    pm = clickstream.product_metrics_batch(spark, folder)
    assert pm.where(F.col("views") + F.col("carts") + F.col("purchases") != F.col("total_events")).count() == 0
    assert pm.agg(F.sum("total_events")).first()[0] == clickstream.silver_events(spark, folder).count()


def test_purchase_totals_reconcile(spark, folder):
    daily = clickstream.daily_revenue_from_messages(spark, folder).agg(F.sum("orders"), F.sum("revenue")).first()
    by_product = clickstream.purchase_revenue_by_product(spark, folder).agg(F.sum("purchases"), F.sum("revenue")).first()
    assert daily[0] == by_product[0]
    assert abs(daily[1] - by_product[1]) < 0.01 * max(1, by_product[0])


def test_session_estimates_within_bounds(spark, folder):
    exact = {r.user_id: r.total_sessions for r in clickstream.user_sessions_exact(spark, folder).collect()}
    est = {r.user_id: r.total_sessions for r in clickstream.user_metrics_batch(spark, folder).collect()}
    assert exact.keys() == est.keys()
    close = 0
    for user, n in exact.items():
        e = est[user]
        assert abs(e - n) <= max(0.3 * n, 1 if n <= 10 else 0)
        close += abs(e - n) <= (1 if n <= 10 else 0.1 * n)
    assert close >= 0.99 * len(exact)


def test_daily_active_estimates(spark, folder):
    exact = {r.event_date: r.active_users for r in clickstream.daily_active_users(spark, folder).collect()}
    est = {r.event_date: r.active_users_est for r in clickstream.daily_active_users_approx(spark, folder).collect()}
    assert exact.keys() == est.keys()
    within10 = 0
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.2 * n
        within10 += abs(est[day] - n) <= 0.1 * n
        if n == 1:
            assert est[day] == 1
    assert within10 >= 0.9 * len(exact)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    return min(abs(lo - target), abs(hi - target)) <= max(1, 0.01 * n) or lo <= target <= hi


def test_order_amount_quantiles(spark, folder):
    valid = orders.order_routing_valid(spark, folder).select("region", "amount").collect()
    by_region = {}
    for r in valid:
        by_region.setdefault(r.region, []).append(r.amount)
    for row in orders.order_amount_quantiles_approx(spark, folder).collect():
        vals = by_region[row.region]
        assert row.orders == len(vals)
        assert row.p50 <= row.p90 <= row.p99
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(vals, q, got)


def test_late_audit_matches_brute_force(spark, folder):
    msgs = sorted(clickstream.valid_messages(spark, folder).collect(),
                  key=lambda r: (r.timestamp, r.partition, r.offset))
    frontier, expected = None, {}
    for r in msgs:
        if frontier is not None and (frontier - r.event_time).total_seconds() >= 120:
            expected[(r.topic, r.partition, r.offset)] = (frontier - r.event_time).total_seconds()
        frontier = r.event_time if frontier is None else max(frontier, r.event_time)
    got = {(r.topic, r.partition, r.offset): r.lateness_seconds
           for r in clickstream.late_event_audit(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-6 for k in got)


def test_order_accounting_law(spark, folder):
    acc = orders.order_row_accounting(spark, folder).first()
    assert acc.distinct_messages == acc.valid_orders + acc.duplicates + acc.rejected
    assert orders.order_routing_valid(spark, folder).count() == acc.valid_orders
    assert orders.order_routing_rejected(spark, folder).count() == acc.rejected


def test_number_rows_is_a_dense_global_order(spark):
    from tidemark.operators.ordering import number_rows

    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5000).repartition(7)
    numbered = number_rows(df, [F.col("k").asc()], "seq").collect()
    assert sorted(r.seq for r in numbered) == list(range(1, 5001))
    assert all(r.seq == r.k + 1 for r in numbered)
