"""How far the streaming enrichment lags behind its facts, measured trigger by trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.plans.profiles import Profile
from tidemark.plans.queries import Tables
from tidemark.sources import feeds
from tidemark.streaming import enrich as live
from tidemark.streaming import launch


def trigger_lags(spark: SparkSession, folder: str, arrivals: list[tuple[str, str]], profile: Profile,
                 marks: DataFrame, root: str) -> DataFrame:
    """Enrich each (inventory, facts) pair of landed tables in its own trigger; one row per pair.

    ``wait_us`` is the time from the newest enriched fact to the landing of its file,
    ``run_us`` the time the trigger took until its output was committed. A trigger without
    facts has no lag. The enriched facts stay under ``root``.
    """
    measured = []
    for trigger, (inventory, facts) in enumerate(arrivals, 1):
        sources = live.file_sources(spark, folder, f"{inventory}.parquet", f"{facts}.parquet")
        query = live.start(live.keyed_union(*sources, profile, marks), f"{root}/out", f"{root}/checkpoint",
                           run=trigger)
        query.awaitTermination()
        run_us = 1000 * sum(p.durationMs["triggerExecution"] for p in query.recentProgress)
        landed = spark.read.schema("landed_at TIMESTAMP").parquet(feeds.table_path(folder, facts))
        measured.append(landed.agg(F.max("landed_at").alias("landed_at")).select(
            F.lit(trigger).alias("trigger"), "landed_at", F.lit(run_us).cast("bigint").alias("run_us")))
    triggers = measured[0]
    for more in measured[1:]:
        triggers = triggers.unionByName(more)
    emitted = launch.enriched(spark, root).groupBy(F.col("run").alias("trigger")).agg(
        F.count(F.lit(1)).alias("facts"), F.count_if("matched").alias("matched"), F.max("ts").alias("newest_ts"))
    wait = F.unix_micros("landed_at") - F.unix_micros("newest_ts")
    none = F.lit(0).cast("bigint")
    return triggers.join(emitted, "trigger", "left").select(
        "trigger", F.coalesce("facts", none).alias("facts"), F.coalesce("matched", none).alias("matched"),
        "landed_at", "newest_ts", wait.alias("wait_us"), "run_us", (wait + F.col("run_us")).alias("lag_us"))


def enrichment_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Lag of the alarm enrichment when each pair of landing files is one trigger."""
    t = Tables(spark, folder)
    arrivals = [(f"inventory_landing_{k}", f"alarm_landing_{k}") for k in range(1, 5)]
    return trigger_lags(spark, folder, arrivals, t.profile("alarms"), t.marks, session.run_folder(spark, "latency"))
