import datetime as dt
import json

import golden
from tidemark.plans import enrich, profiles, queries
from tidemark.sources import feeds
from tidemark.streaming import jobs


def _land(spark, landing, i, rows):
    spark.createDataFrame(rows, feeds.FEED_SCHEMA).coalesce(1).write.parquet(
        str(landing / f"arrival={i}"))
    return (spark.readStream.format("parquet").schema(feeds.FEED_SCHEMA)
            .option("recursiveFileLookup", "true").load(str(landing)))


def test_metrics_stream_equals_batch(spark, odd):
    a = jobs.enrich_metrics_stream(spark, odd)
    b = queries.job_metrics(spark, odd)
    cols = ["topic", "partition", "offset", "key", "matched", "dim_partition", "dim_offset"]
    assert a.count() == b.count()
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0


def test_snapshot_upserts_later_trigger_wins(spark, tmp_path):
    base = golden.BASE
    # Made-up inventory: host h twice in the first trigger, then an older-ts record later.
    first = [("inv.device.snapshot", 0, 1, base, "k", '{"topology":{"HOSTNAME":"h"},"v":1}'),
             ("inv.device.snapshot", 0, 2, base + dt.timedelta(seconds=5), "k",
              '{"topology":{"HOSTNAME":"H"},"v":2}'),
             ("inv.device.snapshot", 1, 7, base, "g", '{"topology":{"HOSTNAME":"g"}}')]
    second = [("inv.device.snapshot", 0, 3, base - dt.timedelta(days=1), "k",
               '{"topology":{"HOSTNAME":"h"},"v":3}'),
              first[0]]                  # a landed copy arriving again
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    for i, rows in enumerate([first, second]):
        stream = _land(spark, tmp_path / "landing", i, rows)
        jobs.snapshot_upserts(spark, stream, table, ck).awaitTermination()
        snap = {r.key: r.offset for r in jobs.current_inventory(spark, table).collect()}
        assert snap == ({"H": 2, "G": 7} if i == 0 else {"H": 3, "G": 7})


def test_alarm_rate_stream_counts_closed_windows_once(spark, tmp_path):
    base = golden.BASE
    # Made-up alarms: two windows, one landed copy arriving in a later trigger.
    a = [("fm.alarm.events", 0, 10 + i, base + dt.timedelta(minutes=i), None,
          '{"alarmedObjectId":"h/1","perceivedSeverity":"MAJOR"}') for i in range(8)]
    late = [("fm.alarm.events", 0, 40, base + dt.timedelta(hours=2), None,
             '{"alarmedObjectId":"h/1","perceivedSeverity":"MINOR"}')]
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for i, rows in enumerate([a, [a[1]] + late]):
        stream = _land(spark, tmp_path / "landing", i, rows)
        (jobs.alarm_rate(stream).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", ck).trigger(availableNow=True).start().awaitTermination())
    got = {(r.window_start.minute, r.severity): r.alarms for r in spark.read.parquet(out).collect()}
    assert got == {(0, "MAJOR"): 5, (5, "MAJOR"): 3}
