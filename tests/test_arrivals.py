"""Copies in a stream, and tables kept in layers, on rows made up for the test."""

import random
from datetime import datetime

from pyspark.sql import functions as F

from tidemark.sources import feeds
from tidemark.streaming import jobs, tables

TS = datetime(2026, 3, 2)


def _stream(spark, landing):
    return spark.readStream.schema(feeds.FEED_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)


def _inventory(offset, key, version):
    return ("inv", 0, offset, TS, None, f'{{"topology":{{"HOSTNAME":"{key}"}},"v":{version}}}')


def test_a_trigger_writes_only_the_keys_it_brings(spark, tmp_path):
    table, landing = str(tmp_path / "table"), tmp_path / "landing"
    arrivals = [[_inventory(k, f"h{k}", 0) for k in range(50)], [_inventory(60, "h7", 1)], [_inventory(61, "new", 1), _inventory(7, "h7", 0)]]
    sizes = []
    for n, rows in enumerate(arrivals):
        spark.createDataFrame(rows, feeds.FEED_SCHEMA).write.parquet(str(landing / str(n)))
        jobs.snapshot_upserts(spark, _stream(spark, str(landing)), table, str(tmp_path / "checkpoint")).awaitTermination()
        sizes.append(spark.read.parquet(*map(str, (tmp_path / "table").glob("layer-*"))).count())
        if n == 1:
            before = sorted(map(tuple, jobs.current_inventory(spark, table).collect()))
            tables.compact(spark, table, jobs.SNAPSHOT_SCHEMA, ["key"])
            assert sorted(map(tuple, jobs.current_inventory(spark, table).collect())) == before
    assert sizes == [50, 51, 52]
    current = {r.key: r.offset for r in jobs.current_inventory(spark, table).collect()}
    assert current == {f"H{k}": k for k in range(50)} | {"H7": 60, "NEW": 61}


def test_a_retried_trigger_counts_once(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1)], "key string, n int")
    path = str(tmp_path / "table")
    for version in (0, 0, 1, 1):
        tables.append(rows.withColumn("n", F.lit(version)), path, version)
    tables.compact(spark, path, rows.schema, ["key"])
    tables.append(rows, path, 1)
    assert [tuple(r) for r in tables.read_merged(spark, path, rows.schema, ["key"]).collect()] == [("a", 1)]
    assert tables.read_merged(spark, str(tmp_path / "none"), rows.schema, ["key"]).isEmpty()
