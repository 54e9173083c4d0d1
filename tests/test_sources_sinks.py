import datetime as dt

from tests.builders import envelopes, order, write_tables
from tidemark.operators.envelope import stamp
from tidemark.sources.messages import kafka_options, read_messages


def test_kafka_options():
    plain = kafka_options("broker:9092", "web-events")
    assert plain == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "web-events",
                     "startingOffsets": "earliest", "failOnDataLoss": "false"}
    # made-up credentials for the test
    secured = kafka_options("b:9093", "order-events", "latest", True, "user", "secret", 500)
    assert secured["kafka.security.protocol"] == "SASL_SSL" and secured["kafka.sasl.mechanism"] == "PLAIN"
    assert 'username="user"' in secured["kafka.sasl.jaas.config"]
    assert secured["startingOffsets"] == "latest" and secured["failOnDataLoss"] == "true"
    assert secured["maxOffsetsPerTrigger"] == "500"


def test_raw_lineage_stamp(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "t"), orders=envelopes([order("1")], topic="order-events", keys=["1"]))
    now = dt.datetime(2026, 3, 7, 8, 9, 10)
    stamped = stamp(read_messages(spark, folder, "order_messages"), "raw", "job-7", now).first()
    assert stamped.load_Time == "2026-03-07 08:09:10" and stamped.job_id == "job-7"
    silver = stamp(read_messages(spark, folder, "order_messages"), "silver", "s-1", now).first()
    assert silver.silver_job_id == "s-1" and silver.silver_load_Time == now
