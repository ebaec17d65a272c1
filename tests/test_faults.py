"""Outages and the counters before an alarm, checked against slow Python versions."""

import datetime as dt
import json
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from tidemark.operators import faults, keys
from tidemark.plans import queries
from tidemark.sources import feeds


def _keyed(spark, folder, table, path):
    rows = spark.read.parquet(f"{folder}/{table}.parquet").withColumn("ts", F.unix_micros("ts")).collect()
    for r in sorted(bf.distinct([r.asDict() for r in rows]), key=lambda r: (r["ts"], r["partition"], r["offset"])):
        doc = bf.decode(r["value"])
        key, reason = bf.fact_key(doc, path)
        if reason is None:
            yield r, doc, key


def _text(doc, name):
    return doc[name] if isinstance(doc.get(name), str) else None


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Made-up alarms of two ports over three days: ties, copies and missing causes included."""
    pick = random.Random(7)
    rows = []
    for offset in range(300):
        alarm = {"alarmedObjectId": pick.choice(["ne1/port-1", "NE1/port-1", "ne2/port-9"]),
                 "perceivedSeverity": pick.choice(["MAJOR", "CRITICAL", "CLEARED", None])}
        if pick.random() < 0.7:
            alarm["probableCause"] = pick.choice(["power", "link", 5])
        ts = dt.datetime(2026, 3, 2) + dt.timedelta(minutes=20 * pick.randrange(216))
        rows += [("fm.alarm.events", offset % 2, offset, ts, None, json.dumps(alarm))] * pick.choice([1, 1, 2])
    folder = str(tmp_path_factory.mktemp("alarms"))
    spark.createDataFrame(rows, feeds.FEED_SCHEMA).write.parquet(f"{folder}/alarm_feed.parquet")
    return folder


@pytest.mark.parametrize("block_seconds", [3600, 86_400])
def test_outages(spark, made_up, block_seconds):
    done, still_open = [], {}
    for r, doc, key in _keyed(spark, made_up, "alarm_feed", "$.alarmedObjectId"):
        group = (doc["alarmedObjectId"].upper(), _text(doc, "probableCause"))
        if doc.get("perceivedSeverity") != "CLEARED":
            still_open.setdefault(group, [r["partition"], r["offset"], key, *group, r["ts"], None, 0])[-1] += 1
        elif group in still_open:
            outage = still_open.pop(group)
            outage[-2] = r["ts"] - outage[-3]
            done.append(outage)
    expected = done + list(still_open.values())
    alarms = keys.usable(keys.keyed_facts(spark.read.parquet(f"{made_up}/alarm_feed.parquet")))
    got = faults.outages(alarms, block_seconds).select(
        "partition", "offset", "key", "object", "cause", F.unix_micros("started_at"), "duration_us", "raises")
    assert done and sorted(map(str, expected)) == sorted(str(list(r)) for r in got.collect())


def test_counters_before_alarms(spark, odd):
    samples = defaultdict(list)
    for r, doc, key in _keyed(spark, odd, "metric_feed", "$.additionalDn"):
        if isinstance(doc.get("value"), (int, float)) and not isinstance(doc["value"], bool):
            samples[key].append((r["ts"], _text(doc, "measurementType"), doc["value"]))
    expected = {}
    for r, _, key in _keyed(spark, odd, "alarm_feed", "$.alarmedObjectId"):
        for ts, measurement, value in samples[key]:
            if r["ts"] - 900_000_000 <= ts <= r["ts"]:
                expected.setdefault((r["partition"], r["offset"], measurement), []).append(value)
    got = {(r["partition"], r["offset"], r["measurement"]): r for r in queries.alarm_counter_context(spark, odd).collect()}
    assert expected and set(got) == set(expected)
    for at, values in expected.items():
        r = got[at]
        assert (r.samples, r.min_value, r.max_value, r.last_value) == (len(values), min(values), max(values), values[-1])
        assert math.isclose(r.avg_value, sum(values) / len(values), rel_tol=1e-9)


@pytest.mark.parametrize("window_seconds", [600, 7200])
def test_root_causes(spark, window_seconds):
    # Made-up alarms on a chain low -> mid -> top, at ten-minute steps so that many times are equal.
    above = {"LOW": {"MID": 1, "TOP": 2}, "MID": {"TOP": 1}}
    pick = random.Random(3)
    alarms = [(dt.datetime(2026, 3, 2) + dt.timedelta(minutes=10 * pick.randrange(60), seconds=pick.choice([0, 0, 1])),
               pick.randrange(2), offset, pick.choice(["low", "Mid", "top", "other"]),
               pick.choice(["CRITICAL", "MAJOR", "CLEARED", None])) for offset in range(150)]
    expected = {}
    for ts, partition, offset, host, severity in alarms:
        found = [(above[host.upper()][h.upper()], h.upper(), p, o, t) for t, p, o, h, s in sorted(alarms, key=lambda a: a[:3])
                 if s == "CRITICAL" and h.upper() in above.get(host.upper(), {})
                 and ts - dt.timedelta(seconds=window_seconds) <= t <= ts]
        if severity != "CLEARED" and found:
            expected[offset] = max(found, key=lambda cause: cause[0])
    rows = [("fm.alarm.events", partition, offset, ts, None,
             json.dumps({"alarmedObjectId": f"{host}/1", "perceivedSeverity": severity}))
            for ts, partition, offset, host, severity in alarms]
    feed = spark.createDataFrame(rows + rows[:20], feeds.FEED_SCHEMA)
    upstream = spark.createDataFrame([(k, u, n) for k, us in above.items() for u, n in us.items()],
                                     "key string, upstream string, steps int")
    got = faults.root_causes(keys.usable(keys.keyed_facts(feed)), upstream, window_seconds).collect()
    assert len(expected) > 10 and len(got) == len(expected)
    assert {r.offset: (r.steps, r.cause_key, r.cause_partition, r.cause_offset, r.cause_ts) for r in got} == expected
