"""Payloads that are not exactly one JSON object, and members that only look like a field."""

import pytest

from tidemark.functions.payload import is_json_object, with_payload
from tidemark.schemas import EVENT_PAYLOAD, ORDER_PAYLOAD

# broken on purpose
NOT_ONE_OBJECT = ['{"%s":"a"} junk', '{"%s":"a"}{"%s":"b"}', '{"%s":"a"}]', "{'%s':'a'}", '{"%s":"a"},"x":1', '[{"%s":"a"}]', '{"%s":"a"', "", "null", None,
                  '{"%s":"a"},"end":1}', '{"%s":"a"},"x":{"y":1}']


@pytest.mark.parametrize("schema,field", [(EVENT_PAYLOAD, "event_id"), (ORDER_PAYLOAD, "order_id")])
def test_only_one_object_counts(spark, schema, field):
    good = [('{"%s":"a"}', "a"), (' {"x":{"y":1},"%s":"a"} ', "a"), ('{"%s":"1.5","x":{"%s":7.25}}', "1.5"), ('{"%s":553.830}', "553.830"), ('{"%s":1e3}', "1e3"),
            ('{"x":{"%s":5.50},"%s":5.5}', "5.5"), ('{"x":[1,{"y":{"%s":5.50}}, "}{"], "%s":5.5,"z":{}}', "5.5"), ('{"%s":5.50,"x":{"%s":5.5}}', "5.50")]
    rows = [(t and t.replace("%s", field), None, False) for t in NOT_ONE_OBJECT] + [(t.replace("%s", field), v, True) for t, v in good]
    frame = with_payload(spark.createDataFrame(rows, "text string, want string, is_object boolean"), "text", schema)
    for row in frame.withColumn("found", is_json_object(frame["text"])).collect():
        assert (row[field], row["found"]) == (row["want"], row["is_object"]), row["text"]
