"""Order edge rows: each changes one thing in a valid order whose product is in the master."""

from tests.builders import envelopes, order, write_tables
from tidemark.plans import orders

MASTER = ["P001", "P002", "P002", "P003"]


def _tables(spark, tmp_path, payloads):
    keys = [None if p is None else str(i) for i, p in enumerate(payloads)]
    rows = envelopes(payloads, topic="order-events", keys=keys)
    return write_tables(spark, str(tmp_path / "tables"), orders=rows, master=MASTER)


CASES = {
    "ok": order("1"),
    "dup": order("1"),
    "padded": order("007", product_id="P003"),
    "seven": order("7", product_id="P003"),
    "null_product": order("10", product_id=None),
    "empty_product": order("11", product_id=""),
    "short_product": order("12", product_id="P7"),
    "unknown": order("13", product_id="P070"),
    "unknown_bad_amount": order("14", product_id="P070", amount="ABC"),
    "null_amount": order("15", amount=None),
    "zero_amount": order("16", amount="0"),
    "negative_amount": order("17", amount="-250"),
    "xyz_quantity": order("18", quantity="XYZ"),
    "fraction_quantity": order("19", quantity="1.5"),
    "null_region": order("20", region=None),
    "fr_region": order("21", region="FR"),
    "x1_id": order("X1"),
    "c_cust": order("22", cust_id="C?"),
    "twice_in_master": order("23", product_id="P002"),
    "newline_product": order("24", product_id="P001\n"),
    "nan_amount": '{"order_id":"25","cust_id":"1","region":"US","product_id":"P001","quantity":1,"amount":NaN}',
    "junk": "not json",
}


def test_routing_rules(spark, tmp_path):
    names = list(CASES)
    path = _tables(spark, tmp_path, list(CASES.values()))
    valid = orders.order_routing_valid(spark, path).collect()
    assert sorted((r.order_id, names[r.offset]) for r in valid) == [
        (1, "ok"), (7, "padded"), (23, "twice_in_master")]
    rejected = {names[r.offset]: r.failed_rules for r in orders.order_routing_rejected(spark, path).collect()}
    assert set(rejected) == set(names) - {"ok", "dup", "padded", "seven", "twice_in_master"}
    assert rejected["unknown"] == ["product_known"]
    assert rejected["unknown_bad_amount"] == ["product_known", "amount_positive"]
    assert rejected["null_product"] == ["product_format", "product_known"]
    assert rejected["x1_id"] == ["order_id_int"]
    assert rejected["c_cust"] == ["cust_id_int"]
    assert rejected["newline_product"] == ["product_format", "product_known"]
    assert rejected["nan_amount"] == ["amount_positive"]
    assert len(rejected["junk"]) == 7
    acc = orders.order_row_accounting(spark, path).first()
    assert acc.distinct_messages == acc.valid_orders + acc.duplicates + acc.rejected


def test_legacy_tables(spark, tmp_path):
    names = list(CASES)
    path = _tables(spark, tmp_path, list(CASES.values()))
    keys = orders.product_keys(spark, path)
    parsed = orders.parsed_orders(spark, path)
    valid = orders.order_valid_rows(parsed, keys).collect()
    # the X1 and C? rows stay valid with a NULL id; the trailing line feed passes the pattern
    # but not the lookup; NaN passes "> 0"
    assert sorted((names[r.offset]) for r in valid) == sorted(
        ["ok", "padded", "twice_in_master", "x1_id", "c_cust", "nan_amount"])
    invalid = {names[r.offset] for r in orders.order_invalid_rows(parsed, keys).collect()}
    assert invalid == {"null_product", "empty_product", "short_product", "unknown_bad_amount", "junk",
                       "newline_product"} - {"newline_product"} | {"junk"}
    suspects = {names[r.offset] for r in orders.suspect_orders(spark, path).collect()}
    assert "null_region" not in suspects and "nan_amount" not in suspects
    assert {"fr_region", "zero_amount", "xyz_quantity", "fraction_quantity", "null_amount"} <= suspects


def test_known_and_unknown_cover_every_message(spark, tmp_path):
    path = _tables(spark, tmp_path, list(CASES.values()))
    known = orders.known_product_orders(spark, path).count()
    legacy_valid = orders.legacy_valid_orders(spark, path).count()
    assert known <= legacy_valid
    unknown = {r.offset for r in orders.unknown_product_orders(spark, path).collect()}
    names = list(CASES)
    assert {"null_product", "empty_product", "unknown", "junk"} <= {names[o] for o in unknown}


def test_current_state_takes_latest_and_changes_are_listed(spark, tmp_path):
    payloads = [order("1", amount=100), order("2"), order("1", amount=120), order("1", amount="XYZ")]
    path = _tables(spark, tmp_path, payloads)
    state = {r.order_id: r for r in orders.order_current_state_batch(spark, path).collect()}
    assert state[1].amount == 120.0 and state[1].messages == 2
    changes = orders.order_changes(spark, path).collect()
    assert [(r.order_id, r.versions, r.first_amount, r.last_amount) for r in changes] == [(1, 2, 100.0, 120.0)]


def test_publish_round_trip(spark, tmp_path):
    payloads = [order("1"), order("2", region=None, quantity="3"), "junk", "[1]"]
    path = _tables(spark, tmp_path, payloads)
    published = orders.order_message_publish_rows(spark, path)
    rows = published.collect()
    assert len(rows) == 2
    assert any('"region":null' in r.value for r in rows)
    from pyspark.sql import functions as F
    from tidemark.schemas import ORDER_PAYLOAD

    back = published.select(F.from_json("value", ORDER_PAYLOAD).alias("j")).select("j.*")
    parsed = orders.order_payload_parse(spark, path).where("order_id is not null").drop(
        "topic", "partition", "offset", "timestamp", "key_text")
    from tests.conftest import same_rows

    assert same_rows(back, parsed)
