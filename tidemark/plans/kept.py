"""Facts kept ready for the as-of join, so that repeated backfills do not shuffle them.

The keyed facts of a feed are written once, bucketed by host key and hour as the join needs
them. A backfill from such a table reads each bucket where it lies and moves inventory only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.functions import json as J
from tidemark.operators import asof
from tidemark.plans import enrich
from tidemark.plans.profiles import Profile
from tidemark.plans.queries import Tables


def keep_facts(facts: DataFrame, profile: Profile, table: str, path: str, buckets: int,
               bucket_seconds: int = asof.DEFAULT_BUCKET_SECONDS) -> None:
    """Write all keyed facts of ``profile`` as the new catalog table ``table``, stored at ``path``.

    Choose ``buckets`` so that one holds a few hundred MB. The time bucket is fixed here.
    """
    keyed = enrich.fact_side(facts, profile, from_marks=False)
    placed = keyed.withColumn("b", asof.bucket_of(F.col("ts"), bucket_seconds)).repartition(buckets, "key", "b")
    (placed.write.bucketBy(buckets, "key", "b").sortBy("key", "b").option("path", path)
     .saveAsTable(table, format="parquet"))


def backfill(spark: SparkSession, table: str, inventory: DataFrame, profile: Profile,
             bucket_seconds: int = asof.DEFAULT_BUCKET_SECONDS, default_json: str = J.SKELETON_JSON) -> DataFrame:
    """Enrich the facts of a table written by :func:`keep_facts` with the given inventory."""
    dims = enrich.dimension_side(inventory, profile)
    joined = asof.asof_join(spark.table(table), dims, bucket_seconds, placed=True)
    return asof.attach(joined, profile.target_field, default_json).select(*enrich.OUTPUT_COLUMNS)


def backfill_kept_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the counter feed by host, then backfill its whole history from there."""
    t = Tables(spark, folder)
    profile, table = t.profile("metrics"), f"kept_counters_{uuid.uuid4().hex[:12]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keep_facts(t.counters, profile, table, session.run_folder(spark, "kept"), buckets)
    return backfill(spark, table, t.inventory, profile)
