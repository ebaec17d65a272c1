"""Launches over landing files, and streams with one dominant host."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import bruteforce
from tidemark.functions import json as J
from tidemark.operators import feed_health
from tidemark.plans import enrich, profiles
from tidemark.sources import feeds
from tidemark.streaming import latency, launch

START = dt.datetime(2026, 3, 2)
POSITION = ("topic", "partition", "offset")


def _at(row):
    return tuple(row[c] for c in POSITION)


def test_launches_equal_a_slow_replay_and_a_repeated_launch_adds_nothing(spark, sf001, tmp_path):
    p, root = profiles.ALARMS, str(tmp_path / "job")
    seen, starts, triggers, first_run = set(), {}, [], {}
    for run in range(1, 4):
        names = [f"inventory_landing_{run}", f"alarm_landing_{run}"]
        for _ in range(2 if run == 2 else 1):
            launch.launch(spark, sf001, *names, p, root, run)
        inventory, alarms = ([r for r in spark.read.parquet(f"{sf001}/{n}.parquet").collect() if _at(r) not in seen]
                             for n in names)
        if run == 1:
            for r in alarms:
                starts[r.partition] = max(starts.get(r.partition, 0), r.offset + 1)
        alarms = [r for r in alarms if r.offset >= starts.get(r.partition, 0)]
        first_run |= {r.offset: run for r in alarms}
        seen |= {_at(r) for r in inventory + alarms}
        triggers.append((inventory, alarms))
    expected = bruteforce.enrich_triggers(triggers, p.dim_key_path, p.fact_key_path)
    got = launch.enriched(spark, root).collect()
    assert len(expected) > 100
    assert sorted((r.offset, r.matched, r.dim_offset or 0) for r in got) == \
        sorted((e["offset"], e["matched"], e["dim_offset"] or 0) for e in expected)
    assert {(r.offset, r.run) for r in got} <= set(first_run.items())
    rejects = spark.read.parquet(f"{root}/rejects")
    assert 0 < rejects.count() == rejects.select(*POSITION).distinct().count()
    assert rejects.where("reason is null").count() == 0


def test_invalid_landing_file_stops_the_launch(spark, tmp_path):
    # Made-up feeds; one record has a negative offset.
    for name, offset in (("inv", 1), ("fact", -1)):
        spark.createDataFrame([(name, 0, offset, START, None, "{}")], feeds.FEED_SCHEMA).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    with pytest.raises(ValueError, match="negative_offset"):
        launch.launch(spark, str(tmp_path), "inv", "fact", profiles.ALARMS, str(tmp_path / "job"), 1)


def test_first_launch_in_a_new_session_sets_its_state_store(spark, tmp_path):
    # Made-up feeds; the alarm is backlog and the inventory record has no host name.
    for name, topic in (("inv", profiles.ALARMS.dim_topic), ("fact", profiles.ALARMS.fact_topic)):
        spark.createDataFrame([(topic, 0, 1, START, None, "{}")], feeds.FEED_SCHEMA).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    root = str(tmp_path / "job")
    launch.launch(spark.newSession(), str(tmp_path), "inv", "fact", profiles.ALARMS, root, 1)
    assert [r.side for r in spark.read.parquet(f"{root}/rejects").collect()] == ["dimension"]


def test_documents_keep_numbers_as_received(spark):
    # Made-up payloads with numbers that no fixed-width type holds.
    digits = "1234567890123456789012345678901234567890123"
    inventory = [("inv.device.snapshot", 0, 1, START, None,
                  ' {"topology": {"HOSTNAME": "h"}, "big": %s, "far": 1e400}\n' % digits)]
    alarms = [("fm.alarm.events", 0, 2, START, None, '{"alarmedObjectId": "h/1", "n": %s}' % digits)]
    frames = [spark.createDataFrame(r, feeds.FEED_SCHEMA) for r in (inventory, alarms)]
    value = enrich.enrich(*frames, profiles.ALARMS).first()["value"]
    assert json.loads(value)["n"] == json.loads(value)["enrichment"]["big"] == int(digits)
    assert '"far": 1e400' in value
    text = feed_health.encode_report(frames[0]).first()["json"]
    assert text == '{"topology":{"HOSTNAME":"h"},"big":%s,"far":1e400}' % digits


def test_compact_text_keeps_strings(spark):
    long = "\\n \\\" x" * 20_000
    rows = spark.createDataFrame([('{ "a b" : [ 1 , "%s" ] , "c" : { } }' % long,)], "value string")
    assert rows.select(J.compact(F.col("value"))).first()[0] == '{"a b":[1,"%s"],"c":{}}' % long


def test_lag_of_each_trigger(spark, tmp_path):
    # Made-up landing files; the second brings only a copy of an alarm landed before.
    p, hour = profiles.ALARMS, dt.timedelta(hours=1)
    device = (p.dim_topic, 0, 1, START, None, '{"topology":{"HOSTNAME":"h"}}')
    alarms = [(p.fact_topic, 0, k, START + k * hour, None, '{"alarmedObjectId":"%s/1"}' % host)
              for k, host in enumerate("hhx")]
    for k, landed in enumerate([alarms, alarms[:1]], 1):
        for table, rows in (("inv", [device]), ("fact", landed)):
            (spark.createDataFrame(rows, feeds.FEED_SCHEMA).withColumn("landed_at", F.lit(START + 5 * k * hour))
             .write.parquet(str(tmp_path / f"{table}_{k}.parquet")))
    marks = spark.createDataFrame([], feeds.MARKS_SCHEMA)
    first, second = latency.trigger_lags(spark, str(tmp_path), [("inv_1", "fact_1"), ("inv_2", "fact_2")], p, marks,
                                         str(tmp_path / "job")).orderBy("trigger").collect()
    assert (first.facts, first.matched, first.newest_ts, first.landed_at) == (3, 2, START + 2 * hour, START + 5 * hour)
    assert first.wait_us == 3 * 3600 * 10**6 and first.lag_us == first.wait_us + first.run_us > first.wait_us
    assert (second.facts, second.matched, second.newest_ts, second.wait_us, second.lag_us) == (0, 0, None, None, None)
    assert second.landed_at == START + 10 * hour and second.run_us > 0
