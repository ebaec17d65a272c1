"""Blocked neighbours and positions equal plain per-key windows, whatever the block size."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import ordering


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: one hot key with many versions, a few small keys, ties in ts.
    rnd = random.Random(7)
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    out = []
    for i in range(600):
        key = "HOT" if i % 3 else f"K{i % 7}"
        ts = base + dt.timedelta(seconds=rnd.randrange(0, 5 * 86400) // 60 * 60)
        out.append((key, ts, rnd.randrange(3), 1000 + i, rnd.choice([None, i, i // 2])))
    return spark.createDataFrame(out, "key string, ts timestamp, partition int, offset bigint, v bigint")


@pytest.mark.parametrize("block", [60, 3600, 86400, 30 * 86400])
def test_neighbours_and_positions(rows, block):
    w = Window.partitionBy("key").orderBy("ts", "partition", "offset")
    ref = rows.select("key", "partition", "offset",
                      F.lag("v").over(w).alias("p"), F.lag("offset").over(w).isNotNull().alias("pe"),
                      F.lead("ts").over(w).alias("n"), F.lead("offset").over(w).isNotNull().alias("ne"),
                      F.row_number().over(w).cast("int").alias("pos"))
    got = ordering.with_neighbour(rows, ["v"], "prev_", "prev", block)
    got = ordering.with_neighbour(got, ["ts"], "next_", "next", block)
    got = ordering.with_position(got, "pos", block)
    got = got.select("key", "partition", "offset", F.col("prev_v").alias("p"),
                     F.col("prev_exists").alias("pe"), F.col("next_ts").alias("n"),
                     F.col("next_exists").alias("ne"), "pos")
    assert got.count() == ref.count()
    assert got.exceptAll(ref).count() == 0
