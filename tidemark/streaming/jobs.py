"""Streaming jobs over a folder of landed feed files, each run to completion.

Every function here starts a Structured Streaming query over the landed
tables of ``folder`` (file sources with the fixed feed schema), runs it until
the available input is processed, and returns the committed output read back
as a DataFrame. Checkpoints and outputs go to a fresh folder under the
session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import session
from tidemark.functions import json as J
from tidemark.operators import keys
from tidemark.plans import enrich as batch
from tidemark.plans import profiles, queries
from tidemark.plans.queries import Tables
from tidemark.sources import feeds
from tidemark.streaming import enrich as live
from tidemark.streaming import tables
from tidemark.streaming.arrivals import first_arrivals


def _glob(table: str) -> str:
    return f"{table}.parquet"


def run_enrichment(spark: SparkSession, landing: str, profile: profiles.Profile,
                   fact_glob: str, marks: DataFrame, out: str, checkpoint: str,
                   inventory_glob: str = "inventory_feed.parquet", seed: DataFrame | None = None,
                   inventory_from: DataFrame | None = None, strict: bool = False,
                   max_files_per_trigger: int | None = None) -> None:
    """One run of the streaming enrichment until the landed input is processed.

    Restarting with the same ``checkpoint`` resumes after the last committed
    trigger, with the lookup state intact. ``inventory_from`` (topic,
    partition, start_offset) starts the inventory stream at a cut, for a
    lookup seeded with ``seed``.
    """
    inv, fac = live.file_sources(spark, landing, inventory_glob, fact_glob, max_files_per_trigger)
    if inventory_from is not None:
        inv = feeds.after_marks(inv, inventory_from)
    keyed = live.keyed_union(inv, fac, profile, marks, strict)
    q = live.start(keyed, out, checkpoint, seed=seed)
    q.awaitTermination()


def _stream_job(spark: SparkSession, folder: str, profile_name: str, fact_table: str,
                **kw) -> DataFrame:
    t = Tables(spark, folder)
    run = session.run_folder(spark, f"enrich-{profile_name}")
    run_enrichment(spark, folder, t.profile(profile_name), _glob(fact_table), t.marks,
                   f"{run}/out", f"{run}/checkpoint", **kw)
    return live.read_output(spark, f"{run}/out")


def enrich_asof_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The alarm enrichment as a stateful stream over the landed feeds."""
    return _stream_job(spark, folder, "alarms", "alarm_feed")


def enrich_metrics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The counter enrichment as a stateful stream over the landed feeds."""
    return _stream_job(spark, folder, "metrics", "metric_feed")


def inventory_cut_at(inventory: DataFrame, at) -> DataFrame:
    """Per inventory partition, the first offset whose record has ts at or after ``at``.

    A partition with no such record is cut after its last offset.
    """
    late = F.col("ts") >= F.lit(at).cast("timestamp")
    return (inventory.groupBy("topic", "partition")
            .agg(F.min(F.when(late, F.col("offset"))).alias("first_late"),
                 F.max("offset").alias("last"))
            .select("topic", "partition",
                    F.coalesce("first_late", F.col("last") + 1).alias("start_offset")))


def cold_start_seeded(spark: SparkSession, folder: str, cut: DataFrame | None = None) -> DataFrame:
    """The alarm stream with its lookup seeded from inventory below a cut.

    ``cut`` holds one ``start_offset`` per inventory (topic, partition); by
    default each partition is cut at its first record from the time the tail
    marks were recorded. Records below the cut seed the state; the inventory
    stream starts at the cut.
    """
    t = Tables(spark, folder)
    p = t.profile("alarms")
    if cut is None:
        start = t.marks.agg(F.min("recorded_at")).scalar()
        cut = inventory_cut_at(t.inventory, start)
    # One cut row per inventory partition: bounded by the partition count.
    cut_rows = F.broadcast(cut.select("topic", "partition", "start_offset"))
    below = (t.inventory.join(cut_rows, ["topic", "partition"])
             .where(F.col("offset") < F.col("start_offset")).drop("start_offset"))
    seed = live.seed_from_snapshot(below, p)
    return _stream_job(spark, folder, "alarms", "alarm_feed", seed=seed, inventory_from=cut)


# ---------------------------------------------------------------- at-least-once topic sink

SINK_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("value", T.StringType()),
])


def topic_rows(enriched: DataFrame) -> DataFrame:
    """Rows for a topic sink: the value, with the source position as headers and columns.

    A Kafka sink may write a row again when a batch is retried (at-least-once);
    readers drop the copies with :func:`dedup_by_source`.
    """
    headers = F.array(
        F.struct(F.lit("src_topic").alias("key"), F.col("topic").cast("binary").alias("value")),
        F.struct(F.lit("src_partition").alias("key"),
                 F.col("partition").cast("string").cast("binary").alias("value")),
        F.struct(F.lit("src_offset").alias("key"),
                 F.col("offset").cast("string").cast("binary").alias("value")))
    return enriched.select("topic", "partition", "offset", "value", headers.alias("headers"))


def start_kafka(keyed: DataFrame, profile: profiles.Profile, brokers: str, checkpoint: str,
                security: dict[str, str] | None = None, available_now: bool = False):
    """Stream the enrichment into the profile's ``out_topic`` (needs the Kafka connector).

    Spark's Kafka sink is at-least-once: a retried batch may write rows again.
    Each record carries its source position in headers so that readers can
    drop the copies (see :func:`dedup_by_source`). The record key stays empty.
    """
    out = topic_rows(live.enrich_stream(keyed)).select("value", "headers")
    opts = {"kafka.bootstrap.servers": brokers, "topic": profile.out_topic}
    for k, v in (security or {}).items():
        opts[k if k.startswith("kafka.") else f"kafka.{k}"] = v
    w = (out.writeStream.format("kafka").options(**opts)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def dedup_by_source(sink_rows: DataFrame) -> DataFrame:
    """One row per source (topic, partition, offset) of an at-least-once sink."""
    return sink_rows.dropDuplicates(feeds.POSITION).select(*SINK_SCHEMA.fieldNames())


def sink_dedup_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Run the alarm stream into an at-least-once sink and read it back without copies.

    The sink appends each micro-batch; a retried batch appends its rows again.
    Each row carries its source position, so the reader keeps one per position.
    """
    t = Tables(spark, folder)
    p = t.profile("alarms")
    run = session.run_folder(spark, "topic-sink")
    inv, fac = live.file_sources(spark, folder, "inventory_feed.parquet", "alarm_feed.parquet")
    out = live.enrich_stream(live.keyed_union(inv, fac, p, t.marks))

    def append(batch_df: DataFrame, batch_id: int) -> None:
        topic_rows(batch_df).drop("headers").write.mode("append").parquet(f"{run}/sink")

    q = (out.writeStream.foreachBatch(append).option("checkpointLocation", f"{run}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return dedup_by_source(spark.read.schema(SINK_SCHEMA).parquet(f"{run}/sink"))


# ---------------------------------------------------------------- upserted tables

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
COUNTS_SCHEMA = T.StructType([
    T.StructField("side", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("records", T.LongType()),
])


def snapshot_upserts(spark: SparkSession, inventory_stream: DataFrame, table: str,
                     checkpoint: str, path: str = keys.DIM_PATH, available_now: bool = True):
    """Keep the last record per key in ``table``: each trigger adds only the keys it brought.

    Read the table with :func:`current_inventory`; :func:`tables.compact` shortens it.
    """

    def merge(batch_df: DataFrame, batch_id: int) -> None:
        k = keys.usable(keys.keyed_dimensions(batch_df, path))
        latest = k.groupBy("key").agg(
            F.max_by(F.struct("partition", "offset", "ts", "value"),
                     F.struct("ts", "partition", "offset")).alias("r"))
        latest = latest.select("key", "r.partition", "r.offset", "r.ts", "r.value")
        tables.append(latest, table, batch_id)

    live.configure(spark)
    once = first_arrivals(inventory_stream)
    w = once.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_inventory(spark: SparkSession, table: str) -> DataFrame:
    """The table kept by :func:`snapshot_upserts`."""
    return tables.read_merged(spark, table, SNAPSHOT_SCHEMA, ["key"])


def inventory_snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The current-inventory table maintained from the inventory stream."""
    session.prepare(spark)
    run = session.run_folder(spark, "snapshot-stream")
    inv = feeds.read_feed_stream(spark, folder, "inventory_feed.parquet")
    snapshot_upserts(spark, inv, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return current_inventory(spark, f"{run}/table")


def reason_count_updates(spark: SparkSession, inventory_stream: DataFrame,
                         alarm_stream: DataFrame, marks: DataFrame, table: str, checkpoint: str,
                         profile: profiles.Profile = profiles.ALARMS,
                         available_now: bool = True):
    """Running keyed/rejected counts per side and reason, each landed record once."""
    dims = batch._read_side(inventory_stream, profile.dim_topic, profile.dim_start, marks)
    facts = batch._read_side(alarm_stream, profile.fact_topic, profile.fact_start, marks)
    _, d_reason = J.dimension_key(J.decode(F.col("value")), profile.dim_key_path)
    _, f_reason = J.fact_key(J.decode(F.col("value")), profile.fact_key_path, profile.delimiter)
    both = (dims.select(*feeds.POSITION, F.lit("dimension").alias("side"),
                        F.coalesce(d_reason, F.lit("keyed")).alias("reason"))
            .unionByName(facts.select(*feeds.POSITION, F.lit("fact").alias("side"),
                                      F.coalesce(f_reason, F.lit("keyed")).alias("reason"))))

    def merge(batch_df: DataFrame, batch_id: int) -> None:
        delta = batch_df.groupBy("side", "reason").agg(F.count(F.lit(1)).alias("records"))
        current = tables.read(spark, table, COUNTS_SCHEMA, before=batch_id)
        total = (current.unionByName(delta).groupBy("side", "reason")
                 .agg(F.sum("records").alias("records")))
        tables.commit(total, table, batch_id)

    live.configure(spark)
    w = first_arrivals(both).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def reject_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running keyed and rejected counts of the alarm job, kept as the feeds stream in."""
    t = Tables(spark, folder)
    run = session.run_folder(spark, "reason-counts")
    inv, fac = live.file_sources(spark, folder, "inventory_feed.parquet", "alarm_feed.parquet")
    reason_count_updates(spark, inv, fac, t.marks, f"{run}/table",
                         f"{run}/checkpoint", t.profile("alarms")).awaitTermination()
    return tables.read(spark, f"{run}/table", COUNTS_SCHEMA)


def alarm_rate(alarm_stream: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Five-minute alarm counts per severity, final once the watermark passes the window.

    Records later than ``lateness`` behind the newest ts seen are dropped, as
    the lateness bound says; each window is emitted once, in append mode. A
    landed copy arriving within the bound is counted once: de-duplication by
    position keeps state only as long as the watermark allows.
    """
    alarms = (alarm_stream.withWatermark("ts", lateness)
              .dropDuplicatesWithinWatermark(feeds.POSITION))
    k = keys.usable(keys.keyed_facts(alarms, keys.ALARM_PATH))
    k = k.select("ts", "key", J.string_at(F.col("doc"), "$.perceivedSeverity").alias("severity"))
    w = F.window("ts", "5 minutes")
    return (k.groupBy(w.alias("w"), "severity")
            .agg(F.count(F.lit(1)).alias("alarms"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "severity", "alarms"))


def alarm_rate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Closed five-minute alarm windows from the alarm stream."""
    session.prepare(spark)
    run = session.run_folder(spark, "alarm-rate")
    alarms = feeds.read_feed_stream(spark, folder, "alarm_feed.parquet")
    q = (alarm_rate(alarms).writeStream.format("parquet").outputMode("append")
         .option("path", f"{run}/out").option("checkpointLocation", f"{run}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{run}/out")


# ---------------------------------------------------------------- merged enriched table

def enriched_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the alarm job, then the backfill, then the job again into one keyed table."""
    run = session.run_folder(spark, "enriched-table")
    schema = live.OUTPUT_SCHEMA
    steps = [queries.job_alarms, queries.backfill_alarms, queries.job_alarms]
    for version, step in enumerate(steps):
        current = tables.read(spark, run, schema)
        merged = tables.merge_by_key(current, step(spark, folder), feeds.POSITION)
        tables.commit(merged, run, version)
    return tables.read(spark, run, schema)
