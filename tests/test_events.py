"""Event edge rows: each changes one thing in a valid event."""

from pyspark.sql import functions as F

from tests.builders import ABSENT, envelopes, event, write_tables
from tidemark.plans import clickstream

GOOD = dict(event_time="2026-03-05T09:59:58.000001+00:00")


def _tables(spark, tmp_path, payloads, coords=None):
    return write_tables(spark, str(tmp_path / "tables"), events=envelopes(payloads, coords=coords))


def test_edge_rows_route_to_silver_or_quarantine(spark, tmp_path):
    payloads = {
        "ok": event("ok"),
        "zero": event("zero", amount=0),
        "no_product": event("no_product", product_id=None, session_id=None),
        "no_id": event(None, user_id=5),
        "no_user": event("no_user", user_id=None),
        "negative": event("negative", amount=-0.01),
        "refund": event("refund", event_type="refund"),
        "Purchase": event("Purchase", event_type="Purchase"),
        "null_amount": event("null_amount", amount=None),
        "null_type": event("null_type", event_type=None),
        "absent_amount": event("absent_amount", amount=ABSENT),
        "junk_time": event("junk_time", event_time="junk"),
        "nan": '{"event_id":"nan","user_id":1,"session_id":1,"event_time":"2026-03-05T09:00:00Z",'
               '"event_type":"view","product_id":"P1","amount":NaN}',
        "trunc1": '{"event_id":"t1","user_id":1',
        "trunc2": '{"event_id":"t2","user',
        "offset_zone": event("offset_zone", event_time="2026-03-05T01:00:00+05:30"),
    }
    path = _tables(spark, tmp_path, list(payloads.values()))
    silver = clickstream.silver_events(spark, path)
    quarantine = clickstream.event_quarantine(spark, path)
    kept = {r.event_id for r in silver.collect()}
    assert kept == {"ok", "zero", "no_product", "offset_zone"}
    rejected = {r.offset: r for r in quarantine.collect()}
    names = list(payloads)
    by_name = {names[o]: r for o, r in rejected.items()}
    assert set(by_name) == set(names) - kept
    assert by_name["no_id"].failed_rules == ["event_id_present"]
    assert by_name["null_amount"].failed_rules == ["amount_non_negative"]
    assert by_name["null_type"].failed_rules == ["event_type_allowed"]
    assert by_name["junk_time"].failed_rules == ["event_time_valid"]
    assert by_name["nan"].failed_rules == ["amount_non_negative"]
    assert len(by_name["trunc1"].failed_rules) == 5 and by_name["trunc1"].raw_event.startswith('{"event_id":"t1"')
    assert by_name["trunc2"].raw_event != by_name["trunc1"].raw_event
    zone = silver.where(F.col("event_id") == "offset_zone").first()
    assert str(zone.event_date) == "2026-03-04"
    assert str(zone.event_time) == "2026-03-04 19:30:00"


def test_duplicates_and_reused_ids(spark, tmp_path):
    same = event("dup")
    payloads = [same, same, event("dup", event_time="2026-03-05T10:00:00Z"), same, event("x", amount=-1)]
    # offsets 0 and 1 are resends; offset 3 is a replayed copy of offset 0; offset 4 repeats too
    coords = [(0, 0), (0, 1), (0, 2), (0, 0), (1, 7)]
    rows = envelopes(payloads, coords=coords)
    rows[3] = rows[0]
    rows.append(rows[4])
    path = write_tables(spark, str(tmp_path / "tables"), events=rows)
    silver = clickstream.silver_events(spark, path)
    assert sorted(str(r.event_time) for r in silver.collect()) == [
        "2026-03-05 09:59:58.000001", "2026-03-05 10:00:00"]
    quarantine = clickstream.event_quarantine(spark, path)
    assert quarantine.count() == 1
    acc = clickstream.event_row_accounting(spark, path).first().asDict()
    assert acc == {"input_rows": 6, "distinct_messages": 4, "replayed_rows": 2, "valid_messages": 3,
                   "silver_rows": 2, "duplicates": 1, "late": 0, "rejected": 1}
    reused = clickstream.reused_event_ids(spark, path).collect()
    assert [(r.event_id, r.times, r.messages) for r in reused] == [("dup", 2, 3)]


def test_legacy_filters_partition_the_rows(spark, tmp_path):
    payloads = [event("a"), event("b", amount=None), event("c", event_type=None), event(None),
                event("d", event_type="VIEW"), event("e", amount=-5, event_type=None),
                '{"event_id":"n","user_id":1,"event_type":"view","amount":NaN}', "junk"]
    path = _tables(spark, tmp_path, payloads)
    valid = {r.offset for r in clickstream.legacy_valid_events(spark, path).collect()}
    invalid = {r.offset for r in clickstream.legacy_invalid_events(spark, path).collect()}
    neither = {r.offset for r in clickstream.unrouted_events(spark, path).collect()}
    assert valid == {0, 6}
    assert invalid == {3, 4, 5, 7}
    assert neither == {1, 2}
    assert valid | invalid | neither == set(range(len(payloads)))


def test_event_dedup_keeps_first_arrival_and_collapses_malformed(spark, tmp_path):
    payloads = [event("a", amount=1.0), event("a", amount=2.0), "junk", '{"x":', event("b")]
    path = _tables(spark, tmp_path, payloads)
    rows = {(r.event_id, r.offset) for r in clickstream.event_dedup(spark, path).collect()}
    assert rows == {("a", 0), (None, 2), ("b", 4)}


def test_bronze_user_peek(spark, tmp_path):
    payloads = ['{"user_id":42}', '{"user_id":"7"}', '{"user_id":null}', '{"x":1}', '{"user_id":5',
                "[1]", "", None]
    path = _tables(spark, tmp_path, payloads)
    got = {r.offset: r.user_id for r in clickstream.bronze_user_peek(spark, path).collect()}
    assert got == {0: "42", 1: "7", 2: None, 3: None, 4: None, 5: None, 6: None, 7: None}
