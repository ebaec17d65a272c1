import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

import bruteforce as bf
from tidemark.plans import queries
from tidemark.streaming import jobs


def _rows(folder, table):
    df = pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
    if "ts" in df:
        epoch = pd.Timestamp(0, tz="UTC")
        df["ts"] = (pd.to_datetime(df["ts"], utc=True) - epoch) // pd.Timedelta(microseconds=1)
    return df.astype(object).where(df.notna(), None).to_dict("records")


def _ts(df, *cols):
    return df.selectExpr("*", *[f"unix_micros({c}) AS {c}_us" for c in cols])


def _pos(r):
    return (r["topic"], r["partition"], r["offset"])


@pytest.fixture(scope="module")
def feeds_odd(odd):
    return {t: _rows(odd, t) for t in ("inventory_feed", "alarm_feed", "metric_feed", "tail_marks")}


def test_dimension_and_fact_keys(spark, odd, feeds_odd):
    got = {_pos(r): (r["key"], r["reason"]) for r in queries.dimension_keys(spark, odd).collect()}
    exp = {_pos(r): bf.dim_key(bf.decode(r["value"]), "$.topology.HOSTNAME")
           for r in bf.distinct(feeds_odd["inventory_feed"])}
    assert got == exp
    got = {_pos(r): (r["key"], r["reason"]) for r in queries.fact_keys(spark, odd).collect()}
    exp = {_pos(r): bf.fact_key(bf.decode(r["value"]), "$.alarmedObjectId")
           for r in bf.distinct(feeds_odd["alarm_feed"])}
    assert got == exp


def test_decode_documents(spark, odd, feeds_odd):
    got = {_pos(r): (r["status"], r["field_count"]) for r in queries.decode_documents(spark, odd).collect()}
    exp = {}
    for t in ("inventory_feed", "alarm_feed", "metric_feed"):
        for r in bf.distinct(feeds_odd[t]):
            d = bf.decode(r["value"])
            exp[_pos(r)] = ("object", len(d)) if d is not None else ("malformed", None)
    assert got == exp


def test_snapshot_versions_and_replacements(spark, odd, feeds_odd):
    keyed = defaultdict(list)
    for r in bf.distinct(feeds_odd["inventory_feed"]):
        doc = bf.decode(r["value"])
        k, reason = bf.dim_key(doc, "$.topology.HOSTNAME")
        if reason is None:
            keyed[k].append((r["ts"], r["partition"], r["offset"], doc))
    for v in keyed.values():
        v.sort(key=lambda x: x[:3])
    snap = {r["key"]: (r["partition"], r["offset"])
            for r in queries.inventory_snapshot(spark, odd).collect()}
    assert snap == {k: v[-1][1:3] for k, v in keyed.items()}
    vers = {(r["partition"], r["offset"]): r for r in
            _ts(queries.inventory_versions(spark, odd), "valid_to").collect()}
    n = 0
    for k, v in keyed.items():
        for i, (ts, p, o, _) in enumerate(v):
            got = vers[(p, o)]
            assert got["version"] == i + 1 and got["key"] == k
            assert got["is_current"] == (i == len(v) - 1)
            assert got["valid_to_us"] == (v[i + 1][0] if i + 1 < len(v) else None)
            n += 1
    assert n == len(vers)

    def dev_id(doc):
        x = bf.get(doc, "$.device.id")
        return x if isinstance(x, int) and not isinstance(x, bool) else None

    exp = set()
    for k, v in keyed.items():
        for a, b in zip(v, v[1:]):
            if dev_id(a[3]) != dev_id(b[3]):
                exp.add((k, b[1], b[2], dev_id(a[3]), dev_id(b[3])))
    got = {(r["key"], r["partition"], r["offset"], r["old_id"], r["new_id"])
           for r in queries.device_replacements(spark, odd).collect()}
    assert got == exp


def test_tombstones(spark, odd, feeds_odd):
    rows = sorted(bf.distinct(feeds_odd["inventory_feed"]),
                  key=lambda r: (r["ts"], r["partition"], r["offset"]))
    exp = {}
    for i, r in enumerate(rows):
        if r["value"] is None:
            k = r["msg_key"]
            n = exp.get(k, (0,))[0] + 1
            later = k is not None and any(
                x["msg_key"] == k and x["value"] is not None for x in rows[i + 1:])
            exp[k] = (n, r["ts"], later)
    got = {r["msg_key"]: (r["tombstones"], r["last_ts_us"], r["revived"])
           for r in _ts(queries.tombstone_report(spark, odd), "last_ts").collect()}
    assert got == exp


def test_offset_gaps_late_and_repeats(spark, odd, feeds_odd):
    allrows = feeds_odd["inventory_feed"] + feeds_odd["alarm_feed"] + feeds_odd["metric_feed"]
    parts = defaultdict(dict)
    for r in allrows:
        parts[(r["topic"], r["partition"])][r["offset"]] = r["ts"]
    gaps, late = set(), set()
    for tp, offs in parts.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                gaps.add((*tp, a + 1, b - 1, b - a - 1))
        high = None
        for o in s:
            if high is not None and offs[o] < high:
                late.add((*tp, o, high - offs[o]))
            high = offs[o] if high is None else max(high, offs[o])
    got = {(r["topic"], r["partition"], r["gap_start"], r["gap_end"], r["missing"])
           for r in queries.offset_gaps(spark, odd).collect()}
    assert got == gaps
    got = {(r["topic"], r["partition"], r["offset"], r["lateness_us"])
           for r in queries.late_records(spark, odd).collect()}
    assert got == late
    copies = Counter(_pos(r) for r in allrows)
    got = {_pos(r): r["copies"] for r in queries.landed_repeats(spark, odd).collect()}
    assert got == {k: c for k, c in copies.items() if c > 1}


def test_hot_keys_and_heavy_hitters(spark, odd, feeds_odd):
    counts = defaultdict(Counter)
    for t, path in (("alarm_feed", "$.alarmedObjectId"), ("metric_feed", "$.additionalDn")):
        for r in bf.distinct(feeds_odd[t]):
            k, reason = bf.fact_key(bf.decode(r["value"]), path)
            if reason is None:
                counts[r["topic"]][k] += 1
    hot = {(r["topic"], r["key"]): (r["rank"], r["facts"]) for r in queries.hot_keys(spark, odd).collect()}
    exp = {}
    for topic, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
        for i, (k, n) in enumerate(ranked):
            exp[(topic, k)] = (i + 1, n)
    assert hot == exp
    heavy = {(r["topic"], r["key"]): r["est_facts"] for r in queries.heavy_hitter_keys(spark, odd).collect()}
    for topic, c in counts.items():
        total = sum(c.values())
        for k, n in c.items():
            if n >= 0.01 * total:
                assert abs(heavy[(topic, k)] - n) <= 0.001 * total
            if n < 0.009 * total:
                assert (topic, k) not in heavy
    approx = queries.approx_distinct_hosts_by_hour(spark, odd).collect()
    assert all(r["est_hosts"] > 0 for r in approx)


def test_bursts_match_bruteforce(spark, odd, feeds_odd):
    per_key = defaultdict(list)
    for r in bf.distinct(feeds_odd["alarm_feed"]):
        doc = bf.decode(r["value"])
        k, reason = bf.fact_key(doc, "$.alarmedObjectId")
        if reason is None:
            per_key[k].append((r["ts"], doc.get("perceivedSeverity") == "CRITICAL"))
    exp = set()
    gap = 600 * 1_000_000
    for k, evs in per_key.items():
        evs.sort()
        start, prev, n, crit = evs[0][0], evs[0][0], 0, 0
        for ts, c in evs:
            if ts - prev > gap:
                exp.add((k, start, prev, n, crit))
                start, n, crit = ts, 0, 0
            prev = ts
            n += 1
            crit += c
        exp.add((k, start, prev, n, crit))
    got = {(r["key"], r["burst_start_us"], r["burst_end_us"], r["alarms"], r["critical"])
           for r in _ts(queries.alarm_bursts(spark, odd), "burst_start", "burst_end").collect()}
    assert got == exp


def test_snapshot_stream_equals_snapshot(spark, odd):
    a = jobs.inventory_snapshot_stream(spark, odd)
    b = queries.inventory_snapshot(spark, odd)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reject_counts_add_up(spark, odd):
    rc = queries.reject_counts(spark, odd)
    stream = {(r["side"], r["reason"]): r["records"] for r in jobs.reject_counts_stream(spark, odd).collect()}
    batch = {(r["side"], r["reason"]): r["records"] for r in rc.where("profile = 'alarms'").collect()}
    assert stream == batch


@pytest.mark.parametrize("block_seconds", [60, 600, 30 * 86400])
def test_bursts_do_not_depend_on_block_size(spark, odd, block_seconds):
    from tidemark.operators import analytics
    keyed = queries._keyed_alarms(spark, odd)
    ref = analytics.bursts(keyed, 600, 3600)
    got = analytics.bursts(keyed, 600, block_seconds)
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


def test_field_profile_and_extract_path(spark, odd, feeds_odd):
    counts = defaultdict(Counter)

    def walk(topic, doc, prefix):
        for k, v in doc.items():
            path = f"{prefix}.{k}" if prefix else k
            counts[(topic, path)][bf.kind(v)] += 1
            if isinstance(v, dict):
                walk(topic, v, path)

    for t in ("inventory_feed", "alarm_feed", "metric_feed"):
        for r in bf.distinct(feeds_odd[t]):
            d = bf.decode(r["value"])
            if d is not None:
                walk(r["topic"], d, "")
    got = {(r.topic, r.path): (r.records, r.nulls, r.strings, r.numbers, r.booleans, r.objects, r.arrays)
           for r in queries.document_field_profile(spark, odd).collect()}
    exp = {k: (sum(c.values()), c["null"], c["string"], c["number"], c["boolean"], c["object"], c["array"])
           for k, c in counts.items()}
    assert got == exp
    got = {_pos(r): (r.kind, r.text) for r in queries.extract_path(spark, odd).collect()}
    for r in bf.distinct(feeds_odd["inventory_feed"]):
        d = bf.decode(r["value"])
        if d is None:
            assert got[_pos(r)] == (None, None)
            continue
        v = bf.get(d, "$.topology.HOSTNAME")
        k = bf.kind(v)
        assert got[_pos(r)] == (k or "absent", v if k == "string" else None)


def test_versions_extend_incrementally(spark, odd):
    from pyspark.sql import functions as F
    from tidemark.operators import inventory
    t = queries.Tables(spark, odd)
    inv = t.inventory
    cut = inv.agg(F.percentile_approx("offset", 0.6)).first()[0]
    first = inventory.versions(inv.where(F.col("offset") < cut))
    extended = inventory.extend_versions(first, inv.where(F.col("offset") >= cut))
    full = inventory.versions(inv)
    assert extended.count() == full.count()
    assert extended.exceptAll(full).count() == 0
