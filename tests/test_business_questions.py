"""Companion products, restated revenue and payload members against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import permutations

from tests.builders import envelopes, event, write_tables
from tidemark.operators.companions import products_seen_together
from tidemark.plans import clickstream, topics

DAY = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def test_companions_equal_a_plain_count_of_pairs(spark):
    rng = random.Random(9)
    rows = [(rng.randint(1, 40), rng.choice([1, 2, None]), rng.choice(["P1", "P10", "P2", "P3", "Ｐ4", "", None])) for _ in range(600)]
    rows += [(4242, 1, f"P{k}") for k in range(60)] * 2  # one session with far more products than others
    sessions = defaultdict(set)
    for user, session, product in rows:
        if session is not None and product:
            sessions[user, session].add(product)
    together, alone = Counter(), Counter()
    for products in sessions.values():
        alone.update(products)
        together.update(permutations(products, 2))
    want = set()
    for product in alone:
        companions = sorted((-n, other.encode(), other) for (one, other), n in together.items() if one == product)[:10]
        want |= {(product, rank, other, -n, -n / alone[product]) for rank, (n, _, other) in enumerate(companions, 1)}
    events = spark.createDataFrame(rows, "user_id int, session_id int, product_id string")
    for most_products in (500, 7):
        assert {tuple(r) for r in products_seen_together(events, most_products=most_products).collect()} == want


def test_revenue_at_close_and_now(spark, tmp_path):
    def purchase(name, amount, kind="purchase"):
        return event(name, event_time="2026-03-05T23:00:00Z", event_type=kind, amount=amount)

    sent = [(purchase("a", 10), 0), (purchase("b", 0.1), 24), (purchase("a", 99), 25), (purchase("c", 0.2), 26), (purchase("v", 5, "view"), 0),
            (event("n", event_time="2026-03-06T01:00:00Z", event_type="purchase", amount=7), 60)]
    rows = [(*envelopes([payload], coords=[(0, k)])[0][:5], DAY + dt.timedelta(hours=hours)) for k, (payload, hours) in enumerate(sent)]
    tables = write_tables(spark, str(tmp_path / "tables"), events=rows + rows[1:2])
    got = {str(r.event_date): tuple(r)[1:] for r in clickstream.daily_revenue_restatement(spark, tables).collect()}
    assert got == {"2026-03-05": (1, 10.0, 3, 10.3, 0.3), "2026-03-06": (0, 0.0, 1, 7.0, 7.0)}


def test_members_and_kinds_of_payloads(spark, tmp_path):
    # made-up payloads, some broken on purpose
    payloads = ['{"a": 1, "b": {"a": "x"}}', '{"b":[], "a":NaN}', '{"a":"1","a":2,"a":3}', '{"\\u0061":null, "A ":true}', "{}", "[1]", "junk", '{"a":1} x', None]
    tables = write_tables(spark, str(tmp_path / "tables"), events=envelopes(payloads) + envelopes(payloads)[:3])
    got = {(r.member, r.kind): (r.messages, r.share, r.first_seen.second, r.last_seen.second) for r in topics.payload_schema_drift(spark, tables).collect()}
    assert got == {("a", "number"): (3, 0.6, 0, 2), ("a", "string"): (1, 0.2, 2, 2), ("a", "null"): (1, 0.2, 3, 3), ("A ", "boolean"): (1, 0.2, 3, 3),
                   ("b", "object"): (1, 0.2, 0, 0), ("b", "array"): (1, 0.2, 1, 1)}
