import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from tidemark.operators import asof
from tidemark.plans import enrich, profiles
from tidemark.sources import feeds
from tidemark.streaming import tables


def _rows(folder, table):
    df = pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
    if "ts" in df:
        epoch = pd.Timestamp(0, tz="UTC")
        df["ts"] = (pd.to_datetime(df["ts"], utc=True) - epoch) // pd.Timedelta(microseconds=1)
    return df.astype(object).where(df.notna(), None).to_dict("records")


def _load(spark, folder, fact_table):
    inv = feeds.read_feed(spark, feeds.table_path(folder, "inventory_feed"))
    facts = feeds.read_feed(spark, feeds.table_path(folder, fact_table))
    marks = feeds.read_marks(spark, feeds.table_path(folder, "tail_marks"))
    return inv, facts, marks


def _spark_rows(df):
    pdf = df.selectExpr("*", "unix_micros(ts) AS ts_us").toPandas()
    out = {}
    for r in pdf.to_dict("records"):
        out[(r["topic"], int(r["partition"]), int(r["offset"]))] = r
    return out


def _check(spark_out, expected):
    assert len(spark_out) == len(expected)
    for e in expected:
        got = spark_out[(e["topic"], e["partition"], e["offset"])]
        assert got["key"] == e["key"]
        assert bool(got["matched"]) == e["matched"]
        if e["matched"]:
            assert int(got["dim_partition"]) == e["dim_partition"]
            assert int(got["dim_offset"]) == e["dim_offset"]
        else:
            assert pd.isna(got["dim_partition"]) and pd.isna(got["dim_offset"])
        value = json.loads(got["value"])
        assert value == e["value"]
        assert list(value)[-1] == "enrichment"


@pytest.mark.parametrize("where", ["sf001", "odd"])
@pytest.mark.parametrize("profile,fact_table", [
    (profiles.ALARMS, "alarm_feed"),
    (profiles.ALARMS_LOCAL, "alarm_feed"),
    (profiles.METRICS, "metric_feed"),
])
def test_job_matches_bruteforce(spark, request, where, profile, fact_table):
    folder = request.getfixturevalue(where)
    inv, facts, marks = _load(spark, folder, fact_table)
    got = _spark_rows(enrich.enrich(inv, facts, profile, marks))
    inv_rows = _rows(folder, "inventory_feed")
    fact_rows = bf.after_marks(_rows(folder, fact_table), _rows(folder, "tail_marks"))
    expected = bf.enrich(inv_rows, fact_rows, profile.dim_key_path, profile.fact_key_path)
    _check(got, expected)


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 7 * 86400])
def test_backfill_independent_of_bucket_width(spark, odd, bucket_seconds):
    inv, facts, marks = _load(spark, odd, "alarm_feed")
    got = _spark_rows(enrich.enrich(inv, facts, profiles.ALARMS, marks, from_marks=False,
                                    bucket_seconds=bucket_seconds))
    expected = bf.enrich(_rows(odd, "inventory_feed"), _rows(odd, "alarm_feed"),
                         "$.topology.HOSTNAME", "$.alarmedObjectId")
    _check(got, expected)


def test_profiles_write_one_output_each_and_a_rerun_replaces_it(spark, odd, tmp_path):
    from tidemark.plans import queries
    t = queries.Tables(spark, odd)
    facts = t.alarms.unionByName(t.counters)
    for _ in range(2):
        rows = queries.write_profiles(spark, odd, str(tmp_path))
        rejects = tables.read(spark, f"{tmp_path}/rejects", "profile STRING, reason STRING")
        for p in t.profiles():
            mine = rows.where(rows.profile == p.profile)
            assert mine.count() == enrich.enrich(t.inventory, facts, p, t.marks).count() > 0
            assert len(list(tmp_path.glob(f"out/version-0-*/out_topic={p.out_topic}/profile={p.profile}"))) == 1
            assert (rejects.where(rejects.profile == p.profile).count()
                    == enrich.rejects(t.inventory, facts, p, t.marks).count() > 0)


def test_topic_rows_carry_source_position(spark, odd):
    from tidemark.plans import queries
    from tidemark.streaming import jobs
    rows = jobs.topic_rows(queries.job_alarms(spark, odd))
    doubled = rows.drop("headers").unionByName(rows.drop("headers").limit(25))
    assert jobs.dedup_by_source(doubled).count() == rows.count()
    h = rows.select("headers").first()[0]
    assert [x["key"] for x in h] == ["src_topic", "src_partition", "src_offset"]


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_all_profiles_in_one_plan_equal_each_job(spark, request, where):
    from tidemark.plans import queries
    folder = request.getfixturevalue(where)
    t = queries.Tables(spark, folder)
    facts = t.alarms.unionByName(t.counters)
    together = queries.job_from_profile(spark, folder)
    cols = ["topic", "partition", "offset", "ts", "key", "matched", "dim_partition", "dim_offset", "value"]
    for p in t.profiles():
        alone = enrich.enrich(t.inventory, facts, p, t.marks).select(*cols)
        mine = together.where(together.profile == p.profile).select(*cols)
        assert mine.count() == alone.count()
        assert mine.exceptAll(alone).count() == 0


def test_reason_counts_equal_output_and_rejects(spark, odd):
    from tidemark.plans import queries
    t = queries.Tables(spark, odd)
    facts = t.alarms.unionByName(t.counters)
    got = {(r.profile, r.side, r.reason): r.records for r in queries.reject_counts(spark, odd).collect()}
    for p in t.profiles():
        rejects = enrich.rejects(t.inventory, facts, p, t.marks).groupBy("side", "reason").count().collect()
        assert {(side, reason): n for (name, side, reason), n in got.items() if name == p.profile and reason != "keyed"
                } == {(r.side, r.reason): r["count"] for r in rejects}
        assert got[p.profile, "fact", "keyed"] == enrich.enrich(t.inventory, facts, p, t.marks).count()


def test_records_repeated_for_every_bucket_are_not_broadcast(spark):
    facts = spark.range(5).select("id", F.lit("h").alias("key"), F.timestamp_seconds("id").alias("ts"))
    dims = spark.range(1, 3).select(F.lit("h").alias("key"), F.timestamp_seconds("id").alias("ts"),
                                    F.lit(0).alias("partition"), F.col("id").alias("offset"))
    joined = asof.asof_join(facts.unionByName(facts), dims, 2, copies=True)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    found = {r.id: r.dim_offset for r in joined.collect()}
    assert found == {0: None, 1: 1, 2: 2, 3: 2, 4: 2} and joined.count() == 5
