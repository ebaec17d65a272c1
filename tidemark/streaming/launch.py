"""The whole enrichment job over files as they land: one call per launch.

A launch checks the new files, fixes where the facts start if it is the first one, sets
aside the records without a usable key, and enriches the rest into a file sink. Everything
it keeps lies under one root folder:

* ``starts``: the first offset of every fact partition, written once;
* ``rejects``: each rejected record once, with its reason;
* ``out``: the enriched facts, each with the number of the launch that emitted it;
* ``checkpoints``: lookup state and progress of both queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import session
from tidemark.operators import feed_health
from tidemark.plans.profiles import Profile
from tidemark.plans.queries import Tables
from tidemark.sources import feeds
from tidemark.streaming import enrich as live
from tidemark.streaming import tables

OUTPUT_SCHEMA = T.StructType([T.StructField("run", T.IntegerType()), *live.OUTPUT_SCHEMA.fields])


def start_positions(spark: SparkSession, facts: DataFrame, topic: str, path: str) -> DataFrame:
    """The tail marks kept at ``path``, recorded from ``facts`` if there are none yet.

    Facts landed before the first launch are backlog, so each partition starts one above
    the greatest offset seen there. A partition that appears later has no mark and is
    read whole.
    """
    if tables.latest_version(spark, path) is None:
        ends = facts.where(F.col("topic") == topic).groupBy("topic", "partition").agg(
            (F.max("offset") + 1).alias("start_offset"), F.current_timestamp().alias("recorded_at"))
        tables.commit(ends, path, 0)
    return tables.read(spark, path, feeds.MARKS_SCHEMA)


def launch(spark: SparkSession, folder: str, inventory: str, facts: str, profile: Profile,
           root: str, run: int) -> None:
    """Process the landed tables ``inventory`` and ``facts`` of ``folder`` as launch ``run``.

    Files and records that an earlier launch on the same ``root`` has processed change
    nothing. After a failure, call it again with the same arguments.
    """
    session.prepare(spark)
    for table in (inventory, facts):
        landed = feeds.read_feed(spark, feeds.table_path(folder, table))
        feed_health.assert_valid(feed_health.validation(landed, table))
    landed_facts = feeds.read_feed(spark, feeds.table_path(folder, facts))
    marks = start_positions(spark, landed_facts, profile.fact_topic, f"{root}/starts")
    sources = live.file_sources(spark, folder, f"{inventory}.parquet", f"{facts}.parquet")
    live.quarantine(*sources, profile, marks, f"{root}/rejects",
                    f"{root}/checkpoints/rejects").awaitTermination()
    live.start(live.keyed_union(*sources, profile, marks), f"{root}/out",
               f"{root}/checkpoints/out", run=run).awaitTermination()


def enriched(spark: SparkSession, root: str) -> DataFrame:
    """All committed output of the launches on ``root``."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{root}/out")


def job_first_start(spark: SparkSession, folder: str) -> DataFrame:
    """The alarm job launched four times, once for each pair of landing files."""
    root = session.run_folder(spark, "first-start")
    profile = Tables(spark, folder).profile("alarms")
    for run in range(1, 5):
        launch(spark, folder, f"inventory_landing_{run}", f"alarm_landing_{run}", profile, root, run)
    return enriched(spark, root)
