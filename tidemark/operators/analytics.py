"""Reports over enriched facts: match health, misses, regions, vendors, windows and sketches.

Reports read the few attributes they need from each inventory version before
the join (see :func:`tidemark.plans.enrich.enrich_columns`), so the enriched
documents are never re-parsed per fact. All aggregates combine map-side, so a
hot host is pre-aggregated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import json as J

FIVE_MINUTES = "5 minutes"


def utc_hour(ts: str = "ts") -> F.Column:
    """The UTC hour of a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def utc_day(ts: str = "ts") -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def severity() -> F.Column:
    return J.string_at(F.col("doc"), "$.perceivedSeverity")


def match_rate(enriched: DataFrame) -> DataFrame:
    """Facts, matched and missed per topic and UTC hour."""
    return (enriched.groupBy("topic", utc_hour().alias("hour"))
            .agg(F.count(F.lit(1)).alias("facts"),
                 F.count(F.when(F.col("matched"), 1)).alias("matched"),
                 F.count(F.when(~F.col("matched"), 1)).alias("missed")))


def unmatched_hosts(enriched: DataFrame, dims: DataFrame) -> DataFrame:
    """Per key with misses: count, first/last miss, and whether inventory came after the last."""
    misses = (enriched.where(~F.col("matched")).groupBy("key")
              .agg(F.count(F.lit(1)).alias("misses"),
                   F.min("ts").alias("first_miss"), F.max("ts").alias("last_miss")))
    latest_dim = dims.groupBy("key").agg(F.max("ts").alias("last_dim_ts"))
    j = misses.join(latest_dim, "key", "left")
    # A dimension at the same ts sorts before the fact, so only a later ts counts.
    later = F.coalesce(F.col("last_dim_ts") > F.col("last_miss"), F.lit(False))
    return j.select("key", "misses", "first_miss", "last_miss", later.alias("later_dimension"))


def late_dimension_misses(enriched: DataFrame, dims: DataFrame) -> DataFrame:
    """Misses whose key has inventory, all of it later than the fact, with the delay."""
    first_dim = dims.groupBy("key").agg(F.min("ts").alias("first_dim_ts"))
    misses = enriched.where(~F.col("matched")).select("topic", "partition", "offset", "key", "ts")
    j = misses.join(first_dim, "key")
    delay = F.unix_micros("first_dim_ts") - F.unix_micros("ts")
    return j.select("topic", "partition", "offset", "key", "ts", "first_dim_ts",
                    delay.alias("delay_us"))


def enrichment_age(enriched: DataFrame) -> DataFrame:
    """Age of the attached record in seconds, per topic and UTC day of the fact."""
    age = (F.unix_micros("ts") - F.unix_micros("dim_ts")) / F.lit(1e6)
    return (enriched.where("matched").groupBy("topic", utc_day().alias("day"))
            .agg(F.count(F.lit(1)).alias("matched"),
                 F.avg(age).alias("avg_age_s"), F.max(age).alias("max_age_s")))


def by_region(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("regional", "severity")
            .agg(F.count(F.lit(1)).alias("alarms"), F.count_distinct("key").alias("hosts")))


def by_vendor_model(enriched: DataFrame) -> DataFrame:
    crit = F.col("severity") == "CRITICAL"
    return (enriched.groupBy("vendor", "model")
            .agg(F.count(F.lit(1)).alias("alarms"),
                 F.count(F.when(crit, 1)).alias("critical"),
                 F.count_distinct("key").alias("hosts")))


def critical_sites(enriched: DataFrame) -> DataFrame:
    keep = (F.col("site_critico") == "S") & F.col("severity").isin("CRITICAL", "MAJOR")
    return enriched.where(keep).select("topic", "partition", "offset", "ts", "key", "site", "severity")


def _sample_stats(value_col: str = "num"):
    v = F.col(value_col)
    return [F.count(F.lit(1)).alias("records"), F.count(v).alias("samples"),
            F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.avg(v).alias("avg_value")]


def metric_hourly(enriched: DataFrame) -> DataFrame:
    hour = utc_hour().alias("hour")
    return enriched.groupBy("regional", "measurement", hour).agg(*_sample_stats())


def impact_by_root(enriched: DataFrame, rolled: DataFrame) -> DataFrame:
    m = enriched.where("matched").select("key", "ts", "severity")
    j = m.join(rolled.select("key", "root"), "key", "left")
    return (j.groupBy("root")
            .agg(F.count(F.lit(1)).alias("alarms"), F.count_distinct("key").alias("hosts"),
                 F.count(F.when(F.col("severity") == "CRITICAL", 1)).alias("critical"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def window_counts(keyed: DataFrame) -> DataFrame:
    """Alarms and distinct hosts per five-minute window (epoch aligned) and severity."""
    w = F.window("ts", FIVE_MINUTES)
    return (keyed.groupBy(w.alias("w"), "severity")
            .agg(F.count(F.lit(1)).alias("alarms"), F.count_distinct("key").alias("hosts"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "severity", "alarms", "hosts"))


def bursts(keyed: DataFrame, gap_seconds: int = 600, block_seconds: int = 3600) -> DataFrame:
    """Runs of a key's alarms where each follows the previous within ``gap_seconds``.

    A hot host is never ordered in one task: alarms are windowed per (key,
    time block); the previous alarm of a block's first row, and the burst
    start carried into a block, come from per-block summaries windowed per key
    (one row per block). Each alarm is labelled with the ts of its burst's
    first alarm and the bursts are plain aggregates.
    """
    gap = gap_seconds * 1_000_000
    rows = keyed.select("key", "ts", (F.col("severity") == "CRITICAL").alias("crit"),
                        F.floor(F.unix_micros("ts") / F.lit(block_seconds * 1_000_000))
                        .cast("bigint").alias("blk"))
    w = Window.partitionBy("key", "blk").orderBy("ts")
    blocks = rows.groupBy("key", "blk").agg(F.max("ts").alias("hi"))
    wb = Window.partitionBy("key").orderBy("blk")
    # The alarm before a block's first one is the last alarm of the key's
    # previous non-empty block.
    blocks = blocks.select("key", "blk", F.lag("hi").over(wb).alias("prev_hi"))
    within = rows.select("*", F.lag("ts").over(w).alias("prev_in"))
    with_prev = within.join(blocks.select("key", "blk", "prev_hi"), ["key", "blk"])
    prev = F.coalesce("prev_in", "prev_hi")
    starts = with_prev.withColumn(
        "is_start", prev.isNull() | (F.unix_micros("ts") - F.unix_micros(prev) > gap))
    # Among alarms at one ts, the burst start sorts first, so a tie never
    # borrows the previous burst's start.
    ordered = (Window.partitionBy("key", "blk").orderBy("ts", F.col("is_start").desc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local_start = F.last(F.when(F.col("is_start"), F.col("ts")), ignorenulls=True).over(ordered)
    labelled = starts.withColumn("local_start", local_start)
    last_start = (labelled.where("is_start").groupBy("key", "blk")
                  .agg(F.max("ts").alias("blk_last_start")))
    carry = (blocks.select("key", "blk").join(last_start, ["key", "blk"], "left")
             .withColumn("carried", F.max("blk_last_start").over(
                 wb.rowsBetween(Window.unboundedPreceding, -1)))
             .select("key", "blk", "carried"))
    done = labelled.join(carry, ["key", "blk"])
    start = F.coalesce("local_start", "carried")
    return (done.groupBy("key", start.alias("burst"))
            .agg(F.min("ts").alias("burst_start"), F.max("ts").alias("burst_end"),
                 F.count(F.lit(1)).alias("alarms"), F.count(F.when(F.col("crit"), 1)).alias("critical"))
            .select("key", "burst_start", "burst_end", "alarms", "critical"))


def metric_windows(keyed: DataFrame) -> DataFrame:
    w = F.window("ts", FIVE_MINUTES)
    return (keyed.groupBy("key", "measurement", w.alias("w")).agg(*_sample_stats())
            .select("key", "measurement", F.col("w.start").alias("window_start"),
                    "records", "samples", "min_value", "max_value", "avg_value"))


def approx_hosts(keyed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact records and a HyperLogLog++ estimate of distinct keys per topic and hour.

    HLL sketches merge map-side and do not depend on partitioning or order; at
    this precision small groups are counted almost exactly.
    """
    hour = utc_hour().alias("hour")
    return (keyed.groupBy("topic", hour)
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct("key", rsd).cast("double").alias("est_hosts")))


def approx_quantiles(keyed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of counter values per key and measurement.

    ``percentile_approx`` keeps a mergeable summary per group with rank error
    at most ``1/accuracy`` of the sample count.
    """
    s = keyed.where(F.col("num").isNotNull())
    q = F.percentile_approx("num", [0.5, 0.95], accuracy)
    return (s.groupBy("key", "measurement")
            .agg(F.count(F.lit(1)).alias("samples"), q.alias("q"))
            .select("key", "measurement", "samples",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def heavy_hitters(keyed: DataFrame, phi: float = 0.01) -> DataFrame:
    """Keys holding at least ``phi`` of their topic's records.

    One pass: per-key counts combine map-side (a hot key becomes one partial
    count per task), and the per-topic total comes from the same counts.
    The reported counts are exact, well inside the allowed error.
    """
    per_key = keyed.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("est_facts"))
    totals = per_key.groupBy("topic").agg(F.sum("est_facts").alias("n"))
    return (per_key.join(totals, "topic")
            .where(F.col("est_facts") >= F.lit(phi) * F.col("n"))
            .select("topic", "key", "est_facts"))


def sample_predicate(fraction: float, seed: int = 0):
    """Keep a record with probability ``fraction``, the same choice for the same record."""
    h = F.xxhash64(F.lit(seed), "topic", "partition", "offset")
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return u < F.lit(fraction)


def coverage(sampled: DataFrame) -> DataFrame:
    return (sampled.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("sampled"),
                 (F.count(F.when(F.col("matched"), 1)) / F.count(F.lit(1))).alias("matched_share")))


def anomaly_scores(history: DataFrame, recent: DataFrame, threshold: float = 3.5,
                   accuracy: int = 10000, keep: tuple[str, ...] = ()) -> DataFrame:
    """Robust z-scores of recent counter values against a per (key, measurement) baseline.

    The baseline is learnt from ``history``: median and median absolute
    deviation (both approximate, mergeable) plus mean and standard deviation.
    ``score`` = (value - median) / (1.4826 * MAD), falling back to the standard
    deviation when the MAD is zero; ``anomalous`` when ``|score| > threshold``.

    ``baseline`` says what the score rests on: ``spread``; ``constant`` where the
    history never varied, so that any other value is anomalous and has no score;
    or ``none`` for a host and measurement without history, which is never anomalous.
    """
    h = history.where(F.col("num").isNotNull())
    med = (h.groupBy("key", "measurement")
           .agg(F.percentile_approx("num", 0.5, accuracy).alias("median"),
                F.count(F.lit(1)).alias("baseline_samples"),
                F.avg("num").alias("mean"), F.stddev_samp("num").alias("stddev")))
    dev = (h.join(med.select("key", "measurement", "median"), ["key", "measurement"])
           .groupBy("key", "measurement")
           .agg(F.percentile_approx(F.abs(F.col("num") - F.col("median")), 0.5, accuracy)
                .alias("mad")))
    base = med.join(dev, ["key", "measurement"])
    r = recent.where(F.col("num").isNotNull()).join(base, ["key", "measurement"], "left")
    scale = (F.when(F.col("mad") > 0, F.col("mad") * 1.4826)
             .when(F.col("stddev") > 0, F.col("stddev")))
    score = (F.col("num") - F.col("median")) / scale
    baseline = (F.when(F.col("median").isNull(), "none").when(scale.isNull(), "constant")
                .otherwise("spread"))
    odd = F.when(baseline == "constant", F.col("num") != F.col("median")).otherwise(
        F.abs(score) > threshold)
    return r.select("topic", "partition", "offset", "ts", "key", "measurement",
                    F.col("num").alias("value"), "median", "mad",
                    F.coalesce("baseline_samples", F.lit(0)).alias("baseline_samples"),
                    baseline.alias("baseline"), score.alias("score"),
                    F.coalesce(odd, F.lit(False)).alias("anomalous"),
                    *keep)


def device_alarm_load(snap: DataFrame, keyed_alarms: DataFrame) -> DataFrame:
    """Alarm load of every current inventory device, with its vendor, model and region.

    Alarms are counted per host first (map-side combined, so a hot host is one
    partial count per task) and only then joined to the one-row-per-host
    snapshot; devices without alarms get zero.
    """
    load = keyed_alarms.groupBy("key").agg(
        F.count(F.lit(1)).alias("alarms"),
        F.count(F.when(F.col("severity") == "CRITICAL", 1)).alias("critical"),
        F.min("ts").alias("first_alarm"), F.max("ts").alias("last_alarm"))
    d = J.with_doc(snap.select("key", "value"))
    devices = d.select("key",
                       J.string_at(F.col("doc"), "$.general.VENDOR").alias("vendor"),
                       J.string_at(F.col("doc"), "$.topology.MODELO").alias("model"),
                       J.string_at(F.col("doc"), "$.location.REGIONAL").alias("regional"))
    j = devices.join(load, "key", "left")
    return j.select("key", "vendor", "model", "regional",
                    F.coalesce("alarms", F.lit(0)).alias("alarms"),
                    F.coalesce("critical", F.lit(0)).alias("critical"),
                    "first_alarm", "last_alarm")
