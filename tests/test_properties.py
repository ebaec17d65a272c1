"""Property: the bucketed as-of join equals a sorted forward fill on random made-up feeds."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import bruteforce as bf
from tidemark.plans import enrich, profiles
from tidemark.sources import feeds

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
HOSTS = ["a", "A", "b", "ß", ""]

event = st.tuples(
    st.booleans(),                          # dimension or fact
    st.sampled_from(HOSTS),
    st.integers(min_value=0, max_value=40),  # minutes after BASE: many ties
    st.integers(min_value=0, max_value=2),   # partition
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=st.lists(event, min_size=1, max_size=40),
       bucket=st.sampled_from([60, 600, 3600]))
def test_asof_join_equals_forward_fill(spark, events, bucket):
    inv, facts = [], []
    for i, (is_dim, host, minute, part) in enumerate(events):
        ts = BASE + dt.timedelta(minutes=minute)
        if is_dim:
            inv.append(("inv.device.snapshot", part, 100 + i, ts, None,
                        json.dumps({"topology": {"HOSTNAME": host}, "n": i})))
        else:
            facts.append(("fm.alarm.events", part, 100 + i, ts, None,
                          json.dumps({"alarmedObjectId": f"{host}/x", "n": i})))
    p = profiles.ALARMS
    got = enrich.enrich(spark.createDataFrame(inv, feeds.FEED_SCHEMA),
                        spark.createDataFrame(facts, feeds.FEED_SCHEMA), p,
                        bucket_seconds=bucket).collect()

    def as_rows(rows):
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return [dict(topic=r[0], partition=r[1], offset=r[2],
                     ts=(r[3] - epoch) // dt.timedelta(microseconds=1), msg_key=None, value=r[5])
                for r in rows]

    exp = {r["offset"]: (r["matched"], r["dim_offset"])
           for r in bf.enrich(as_rows(inv), as_rows(facts), p.dim_key_path, p.fact_key_path)}
    assert {r.offset: (r.matched, r.dim_offset) for r in got} == exp
