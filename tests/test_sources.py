import datetime as dt

import pytest

from tidemark.sources import feeds


def test_kafka_options_prefix_security_settings():
    # Made-up broker address and secret values for the test.
    opts = feeds.kafka_options("broker:9092", "inv.device.snapshot", "earliest",
                               {"security.protocol": "SASL_SSL", "kafka.sasl.mechanism": "PLAIN"})
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["subscribe"] == "inv.device.snapshot"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert opts["kafka.sasl.mechanism"] == "PLAIN"
    with pytest.raises(ValueError):
        feeds.kafka_options("b", "t", "newest")


def test_kafka_rows_map_to_feed_columns(spark):
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame(
        [(b"NE1", b'{"a":1}', "inv.device.snapshot", 3, 17, ts), (None, None, "inv.device.snapshot", 3, 18, ts)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    out = feeds.kafka_columns(raw)
    assert out.schema.simpleString() == feeds.FEED_SCHEMA.simpleString()
    rows = out.collect()
    assert rows[0].msg_key == "NE1" and rows[0].value == '{"a":1}'
    assert rows[1].value is None


def test_tail_keeps_unmarked_partitions_whole(spark):
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("t", 0, o, ts, None, "{}") for o in (5, 9, 9, 12)] + [("t", 1, 3, ts, None, "{}")]
    feed = spark.createDataFrame(rows, feeds.FEED_SCHEMA)
    marks = spark.createDataFrame([("t", 0, 9, ts)], feeds.MARKS_SCHEMA)
    got = sorted((r.partition, r.offset) for r in feeds.tail(feed, marks).collect())
    assert got == [(0, 9), (0, 12), (1, 3)]


def test_validation_gate_fails_on_schema_violations(spark):
    from tidemark.operators import feed_health
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up landed rows: a conflicting copy, a negative offset and a foreign topic.
    rows = [("t", 0, 1, ts, None, "{}"), ("t", 0, 1, ts, None, '{"a":1}'),
            ("t", 0, -5, ts, None, None), ("u", 0, 2, ts, "k", "{}"), ("t", 1, 3, ts, None, "{}")]
    report = feed_health.validation(spark.createDataFrame(rows, feeds.FEED_SCHEMA), "x")
    got = {r.check_name: r.violations for r in report.collect()}
    assert got == {"null_topic": 0, "null_partition": 0, "null_offset": 0, "null_ts": 0,
                   "negative_offset": 1, "negative_partition": 0, "conflicting_copy": 2,
                   "foreign_topic": 1}
    with pytest.raises(ValueError, match="negative_offset"):
        feed_health.assert_valid(report)
    clean = feed_health.validation(spark.createDataFrame(rows[:2], feeds.FEED_SCHEMA), "x")
    feed_health.assert_valid(clean)
