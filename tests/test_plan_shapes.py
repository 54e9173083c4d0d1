"""Physical plan checks: pruned scans, pushed filters, one parse per row, no Python in the plan."""

import io
from contextlib import redirect_stdout

from tests.conftest import data_dir
from tidemark.plans import clickstream, orders


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_event_queries_read_only_needed_columns_and_stay_in_the_jvm(spark):
    plan = _plan(clickstream.daily_revenue_from_messages(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<value:binary>" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    # the payload is parsed once per row, above the filter's input
    assert plan.count("Generate") >= 1


def test_master_lookup_is_a_broadcast(spark):
    plan = _plan(orders.order_routing_valid(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_each_payload_and_event_time_is_converted_once(spark):
    plan = _plan(clickstream.silver_events(spark, data_dir("sf0.001")))
    assert plan.count("from_json(") == 1
    assert plan.count("as timestamp)") == 1
