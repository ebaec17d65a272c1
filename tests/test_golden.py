import json

import pytest

import golden
from tidemark.plans import enrich, profiles
from tidemark.sources import feeds


def _frames(spark, rows=golden.ROWS, start=1):
    inv, alarms = golden.feed_rows(rows, start)
    return (spark.createDataFrame(inv, feeds.FEED_SCHEMA),
            spark.createDataFrame(alarms, feeds.FEED_SCHEMA))


def _by_offset(df):
    return {r["offset"] - 1000: r for r in df.collect()}


def _check_outputs(out):
    facts = {n for n, e in golden.EXPECTED.items()
             if e == "miss" or (isinstance(e, tuple) and e[0] == "hit")}
    assert set(out) == facts
    for n in facts:
        r = out[n]
        e = golden.EXPECTED[n]
        value = json.loads(r["value"])
        assert list(value)[-1] == "enrichment"
        if e == "miss":
            assert r["matched"] is False and r["dim_offset"] is None
            assert value["enrichment"]["topology"]["HOSTNAME"] is None
            assert value["enrichment"]["cm"] == {}
        else:
            assert r["matched"] is True and r["dim_offset"] - 1000 == e[1]
            dim = json.loads(golden.ROWS[e[1] - 1][1])
            assert value["enrichment"] == dim
    five = json.loads(out[5]["value"])
    assert five["Enrichment"] == 8 and five["n"] is None and "extra" in five["enrichment"]
    assert json.loads(out[18]["value"])["x"] == {"enrichment": 1}
    assert out[14]["key"] == ""


def test_golden_batch(spark):
    inv, alarms = _frames(spark)
    _check_outputs(_by_offset(enrich.enrich(inv, alarms, profiles.ALARMS)))


def test_golden_rejects(spark):
    inv, alarms = _frames(spark)
    rej = {r["offset"] - 1000: r["reason"]
           for r in enrich.rejects(inv, alarms, profiles.ALARMS).collect()}
    expected = {n: e for n, e in golden.EXPECTED.items()
                if isinstance(e, str) and e not in ("miss", "stored")}
    assert rej == expected


def test_golden_strict_fails_naming_the_record(spark):
    inv, alarms = _frames(spark)
    with pytest.raises(Exception, match="reason=(no_delimiter|key_null|key_not_string)"):
        enrich.enrich(inv, alarms, profiles.ALARMS, strict=True).collect()


def test_stream_single_trigger_equals_batch(spark, odd):
    from tidemark.streaming import jobs
    from tidemark.plans import queries
    a = jobs.enrich_asof_stream(spark, odd)
    b = queries.job_alarms(spark, odd)
    cols = ["topic", "partition", "offset", "key", "matched", "dim_partition", "dim_offset"]
    assert a.count() == b.count()
    diff = a.select(*cols).exceptAll(b.select(*cols)).count()
    assert diff == 0
    va = {(r.topic, r.partition, r.offset): json.loads(r.value) for r in a.collect()}
    vb = {(r.topic, r.partition, r.offset): json.loads(r.value) for r in b.collect()}
    assert va == vb


def test_batch_plan_has_no_python_and_one_fact_shuffle_for_the_join(spark, sf001):
    from tidemark.plans.queries import Tables
    t = Tables(spark, sf001)
    joined = enrich.enrich(t.inventory, t.counters, t.profile("metrics"), from_marks=False)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan

