"""Neighbours and positions of rows in (ts, partition, offset) order within a key.

A plain window partitioned by key sorts all of a key's rows in one task. Here
rows are windowed per (key, time block); a block's first and last rows reach
across to the neighbouring non-empty blocks through per-block summaries (one
row per block), which are the only rows windowed per key. A key with any
number of rows is therefore spread over its blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["ts", "partition", "offset"]
DEFAULT_BLOCK_SECONDS = 86400


def _blocked(df: DataFrame, block_seconds: int) -> DataFrame:
    blk = F.floor(F.unix_micros("ts") / F.lit(block_seconds * 1_000_000)).cast("bigint")
    return df.withColumn("_blk", blk)


def with_neighbour(df: DataFrame, cols: list[str], prefix: str, direction: str = "prev",
                   block_seconds: int = DEFAULT_BLOCK_SECONDS) -> DataFrame:
    """Add ``prefix + c`` for each column of the previous (or next) row of the same key.

    Also adds ``prefix + "exists"``: whether such a row exists (the columns
    themselves may be null). ``df`` needs ``key, ts, partition, offset``.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    step = F.lag if direction == "prev" else F.lead
    pick = F.max_by if direction == "prev" else F.min_by
    rec = F.struct(*[F.col(c) for c in cols])
    b = _blocked(df, block_seconds)
    w = Window.partitionBy("key", "_blk").orderBy(*ORDER)
    inner = b.select("*", step(rec).over(w).alias("_in"), step(F.lit(True)).over(w).alias("_in_has"))
    edges = b.groupBy("key", "_blk").agg(pick(rec, F.struct(*ORDER)).alias("_edge"))
    wb = Window.partitionBy("key").orderBy("_blk")
    edges = edges.select("key", "_blk", step("_edge").over(wb).alias("_across")).hint("merge")
    j = inner.join(edges, ["key", "_blk"])
    within = F.col("_in_has").isNotNull()
    value = F.when(within, F.col("_in")).otherwise(F.col("_across"))
    out = j.select("*", *[value[c].alias(prefix + c) for c in cols],
                   (within | F.col("_across").isNotNull()).alias(prefix + "exists"))
    return out.drop("_blk", "_in", "_in_has", "_across")


def with_position(df: DataFrame, name: str = "version",
                  block_seconds: int = DEFAULT_BLOCK_SECONDS) -> DataFrame:
    """Add ``name``: the row's 1-based position within its key in (ts, partition, offset) order."""
    b = _blocked(df, block_seconds)
    w = Window.partitionBy("key", "_blk").orderBy(*ORDER)
    counts = b.groupBy("key", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    wb = (Window.partitionBy("key").orderBy("_blk")
          .rowsBetween(Window.unboundedPreceding, -1))
    before = counts.select("key", "_blk", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_before"))
    inner = b.select("*", F.row_number().over(w).alias("_rank"))
    j = inner.join(before, ["key", "_blk"])
    return (j.withColumn(name, (F.col("_before") + F.col("_rank")).cast("int"))
            .drop("_blk", "_rank", "_before"))
