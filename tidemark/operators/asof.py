"""Left as-of join of facts to the dimension version current for their key.

Order of events: ``(ts, dimensions before facts, partition, offset)``. A fact
sees the last keyed dimension of its key at or before its ``ts``; ties between
dimensions at one ``ts`` go to the higher (partition, offset).

Plan, designed so that one hot key does not land in one task:

1. ``versions``: each dimension record gets ``next_ts``, the ``ts`` of the next
   version of its key, so it is valid on ``[ts, next_ts)``. Only dimension rows
   are windowed, per (key, time block).
2. Facts are placed in time buckets. For every (key, bucket) that has facts the
   candidate versions are the ones starting in that bucket plus the single
   version carried in from earlier buckets. The carry-in is found by a window
   over (key, bucket) pairs, whose size per key is bounded by the number of
   buckets, not by the number of facts.
3. Facts join the candidates on (key, bucket) with the validity interval as an
   extra condition; at most one candidate matches. This is an ordinary
   shuffle join that adaptive execution may split when a (key, bucket) is hot,
   and a hot key is already spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.operators import ordering

DEFAULT_BUCKET_SECONDS = 3600

_BASE_FIELDS = ["ts", "partition", "offset", "next_ts"]


def bucket_of(ts, bucket_seconds: int):
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def versions(dims: DataFrame) -> DataFrame:
    """Dimension rows (key, ts, partition, offset, ...) with ``next_ts``.

    ``next_ts`` is null for the current version; a version replaced at its own
    ``ts`` has an empty validity interval. The next version is found per (key,
    time block), so a key with very many versions is not sorted in one task.
    """
    return ordering.with_neighbour(dims, ["ts"], "next_", "next").drop("next_exists")


def candidates(fact_buckets: DataFrame, vers: DataFrame, bucket_seconds: int,
               carried: list[str]) -> DataFrame:
    """Versions that can serve the facts of each (key, b): ``key, b`` + version fields."""
    fields = _BASE_FIELDS + carried
    v = vers.withColumn("b", bucket_of(F.col("ts"), bucket_seconds))
    ver = F.struct(*[F.col(c) for c in fields])
    order = F.struct("ts", "partition", "offset")
    last_in_bucket = (v.groupBy("key", "b")
                      .agg(F.max_by(ver, order).alias("ver"))
                      .withColumn("kind", F.lit(1)))
    needed = (fact_buckets
              .withColumn("ver", F.lit(None).cast(last_in_bucket.schema["ver"].dataType))
              .withColumn("kind", F.lit(0)))
    w = (Window.partitionBy("key").orderBy("b", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried_in = (needed.unionByName(last_in_bucket)
                  .withColumn("carry", F.last("ver", ignorenulls=True).over(w))
                  .where((F.col("kind") == 0) & F.col("carry").isNotNull())
                  .select("key", "b", *[F.col("carry")[c].alias(c) for c in fields]))
    starting = v.select("key", "b", *fields)
    return carried_in.unionByName(starting)


def asof_join(facts: DataFrame, dims: DataFrame,
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS, placed: bool = False,
              copies: bool = False) -> DataFrame:
    """Attach to each fact the dimension version current at its ``ts``.

    ``facts``: one row per fact with ``key`` and ``ts`` (other columns pass).
    ``dims``: one row per keyed dimension record with ``key, ts, partition,
    offset`` and any further columns to carry (such as ``dim_json`` or a few
    extracted attributes). Adds ``dim_partition``, ``dim_offset``, ``dim_ts``,
    the carried columns (null on a miss) and ``matched``; exactly one output
    row per fact. ``placed`` facts hold their time bucket as ``b`` and come
    bucketed by (key, b), so they are joined without a shuffle. With ``copies``
    equal facts count once: they are dropped after the shuffle of the join, so
    payloads travel no second time for it.
    """
    carried = [c for c in dims.columns if c not in ("key", "ts", "partition", "offset")]
    vers = versions(dims.select("key", "ts", "partition", "offset", *carried))
    f = facts if placed else facts.withColumn("b", bucket_of(F.col("ts"), bucket_seconds))
    if copies:
        f = f.repartition("key", "b").distinct()
    # Touch every fact column so this branch keeps the same upstream columns as
    # the join branch: the two then share one fact shuffle (and one parse).
    need = (f.groupBy("key", "b")
            .agg(F.count(F.struct(*[F.col(c) for c in facts.columns])).alias("facts"))
            .where(F.col("facts") > 0)
            .select("key", "b")) if not placed else f.select("key", "b").distinct()
    cand = candidates(need, vers, bucket_seconds, carried).select(
        F.col("key").alias("c_key"), F.col("b").alias("c_b"),
        F.col("ts").alias("dim_ts"), F.col("next_ts").alias("c_next"),
        F.col("partition").alias("dim_partition"), F.col("offset").alias("dim_offset"),
        *carried)
    # A record is repeated for every bucket that it serves. That makes this side far larger than
    # its inputs let expect, so it must not be broadcast.
    cand = cand.hint("merge")
    cond = ((f["key"] == cand["c_key"]) & (f["b"] == cand["c_b"])
            & (cand["dim_ts"] <= f["ts"])
            & (cand["c_next"].isNull() | (cand["c_next"] > f["ts"])))
    joined = f.join(cand, cond, "left")
    return (joined
            .drop("c_key", "c_b", "c_next", "b")
            .withColumn("matched", F.col("dim_partition").isNotNull()))


def attach(joined: DataFrame, target: str = "enrichment",
           default_json: str = J.SKELETON_JSON) -> DataFrame:
    """Build ``value``: the fact body with ``target`` appended last.

    ``body`` is the fact document without its top-level ``target`` field;
    the appended value is the dimension document, or ``default_json`` on a miss.
    """
    enrichment = F.coalesce(F.col("dim_json"), F.lit(default_json))
    return joined.withColumn("value", J.append_field(F.col("body"), target, enrichment))
