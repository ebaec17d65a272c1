"""Faults behind the alarms: outages, the counters before an alarm, and causes upstream.

Rows are ordered only within a block of time, so neither a busy object nor a busy host is
ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.operators import keys

DAY_SECONDS = 86_400


def _block(at: Column, seconds: int) -> Column:
    """Start of the time block that holds ``at``, both in microseconds."""
    return at - F.pmod(at, F.lit(seconds * 1_000_000))


def outages(alarms: DataFrame, block_seconds: int = DAY_SECONDS) -> DataFrame:
    """One row per outage of an object and cause: from the first raise to the next clear.

    ``alarms`` are keyed alarm records. A clear with nothing open is ignored; an outage
    without a clear stays open, with null ``cleared_at`` and ``duration_us``. All raises
    between two clears belong to one outage, so an outage is named by the number of
    clears before it.
    """
    doc = F.col("doc")
    rows = alarms.select(
        "topic", "partition", "offset", "ts", "key",
        J.upper_key(J.string_at(doc, keys.ALARM_PATH)).alias("object"),
        J.string_at(doc, "$.probableCause").alias("cause"),
        F.coalesce(J.string_at(doc, "$.perceivedSeverity") == "CLEARED", F.lit(False)).alias("clears"),
        _block(F.unix_micros("ts"), block_seconds).alias("block"),
    ).distinct()
    clears = F.count(F.when(F.col("clears"), 1))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("object", "cause", "block").agg(clears.alias("n")).select(
        F.col("object").alias("of_object"), F.col("cause").alias("of_cause"), F.col("block").alias("of_block"),
        F.coalesce(F.sum("n").over(before.partitionBy("object", "cause").orderBy("block")), F.lit(0)).alias("carried"))
    same = ((F.col("object") == F.col("of_object")) & F.col("cause").eqNullSafe(F.col("of_cause"))
            & (F.col("block") == F.col("of_block")))
    in_block = clears.over(before.partitionBy("object", "cause", "block").orderBy("ts", "partition", "offset"))
    numbered = rows.withColumn("earlier", in_block).join(blocks, same)
    raised = F.when(~F.col("clears"), F.struct("ts", "partition", "offset", "topic", "key"))
    found = (numbered.groupBy("object", "cause", (F.col("carried") + F.col("earlier")).alias("outage"))
             .agg(F.min(raised).alias("first"), F.count(raised).alias("raises"),
                  F.max(F.when(F.col("clears"), F.col("ts"))).alias("cleared_at"))
             .where("raises > 0"))
    return found.select(
        "first.topic", "first.partition", "first.offset", "first.key", "object", "cause",
        F.col("first.ts").alias("started_at"), "cleared_at",
        (F.unix_micros("cleared_at") - F.unix_micros("first.ts")).alias("duration_us"), "raises")


def counter_context(alarms: DataFrame, counters: DataFrame, lookback_seconds: int = 900) -> DataFrame:
    """Per alarm and measurement: the host's counters of the ``lookback_seconds`` before it.

    Both inputs are keyed records. Time is cut into blocks as long as the look-back, so an
    alarm sees the end of one block and the beginning of the next. Both come from running
    aggregates over the samples of a block; no alarm is paired with single samples.
    Alarms without samples give no row.
    """
    at, doc = F.unix_micros("ts"), F.col("doc")
    samples = counters.select(
        "key", J.string_at(doc, "$.measurementType").alias("measurement"), "topic", "partition", "offset",
        at.alias("at"), J.number_at(doc, "$.value").alias("value"), _block(at, lookback_seconds).alias("block"),
    ).where("value IS NOT NULL").distinct()
    alarm = F.struct("topic", "partition", "offset", "ts").alias("alarm")
    start = at - F.lit(lookback_seconds * 1_000_000)
    ends = F.array(*[
        F.struct(_block(t, lookback_seconds).alias("block"), t.alias("at"), F.lit(backwards).alias("backwards"))
        for t, backwards in ((at, False), (start, True))])
    asked = (alarms.select("key", "topic", "partition", "offset", "ts").distinct()
             .select("key", alarm, F.explode(ends).alias("end")).select("key", "alarm", "end.*")
             .join(samples.select("key", "block", "measurement").distinct(), ["key", "block"]))
    rows = samples.select("key", "block", "measurement", "at", "value",
                          F.struct("at", "partition", "offset", "value").alias("sample")
                          ).unionByName(asked, allowMissingColumns=True)

    # At equal times samples come first in either direction, so both ends are included.
    group = Window.partitionBy("key", "measurement", "block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_alarm = F.col("alarm").isNotNull()
    upto, since = group.orderBy("at", is_alarm), group.orderBy(F.desc("at"), is_alarm)

    def seen(aggregate: Column) -> Column:
        return F.when(F.col("backwards"), aggregate.over(since)).otherwise(aggregate.over(upto))

    parts = rows.select(
        "key", "measurement", "alarm", seen(F.count("value")).alias("n"), seen(F.min("value")).alias("low"),
        seen(F.max("value")).alias("high"), seen(F.sum("value")).alias("total"), seen(F.max("sample")).alias("last"),
    ).where(is_alarm & (F.col("n") > 0))
    return (parts.groupBy("alarm", "key", "measurement")
            .agg(F.sum("n").alias("samples"), F.min("low").alias("min_value"), F.max("high").alias("max_value"),
                 (F.sum("total") / F.sum("n")).alias("avg_value"), F.max("last").alias("last"))
            .select("alarm.topic", "alarm.partition", "alarm.offset", "measurement", "alarm.ts", "key", "samples",
                    "min_value", "max_value", "avg_value", F.col("last.value").alias("last_value")))


def root_causes(alarms: DataFrame, upstream: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Alarms that follow a critical alarm on a device upstream of their host.

    ``alarms`` are keyed records, ``upstream`` comes from :func:`topology.upstream`. The cause
    is the farthest upstream device with a critical alarm at most ``window_seconds`` earlier,
    and there the first such alarm. Time is cut into blocks as long as the window, so the
    first critical alarm lies either in the rest of the block where the window starts or at
    the opening of the next; no alarm is paired with every critical one.
    """
    span = F.lit(window_seconds * 1_000_000)
    block = _block(F.col("at"), window_seconds).alias("block")
    rows = alarms.select("topic", "partition", "offset", "ts", "key",
                         J.string_at(F.col("doc"), "$.perceivedSeverity").alias("severity")).distinct()
    critical = rows.where("severity = 'CRITICAL'").select(
        "key", F.unix_micros("ts").alias("at"), F.struct("ts", "partition", "offset").alias("cause")).select("*", block)
    asked = (rows.where(~F.col("severity").eqNullSafe(F.lit("CLEARED")))
             .select("key", F.struct("topic", "partition", "offset", "ts", "key").alias("alarm"),
                     (F.unix_micros("ts") - span).alias("at"))
             .join(upstream, "key").select(F.col("upstream").alias("key"), "steps", "alarm", "at", block)
             .join(critical.select("key").distinct(), "key", "left_semi"))
    # Backwards in time, the least cause so far is the next one; at equal times causes come first.
    is_alarm = F.col("alarm").isNotNull()
    since = (Window.partitionBy("key", "block").orderBy(F.desc("at"), is_alarm)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rest = critical.unionByName(asked, allowMissingColumns=True).withColumn("cause", F.min("cause").over(since))
    opening = critical.groupBy("key", (F.col("block") - span).alias("block")).agg(F.min("cause").alias("opening"))
    in_window = F.when(F.col("opening.ts") <= F.col("alarm.ts"), F.col("opening"))
    causes = (rest.where(is_alarm).join(opening, ["key", "block"], "left")
              .select("alarm", F.struct("steps", "key", F.coalesce("cause", in_window).alias("first")).alias("cause"))
              .where("cause.first IS NOT NULL"))
    return causes.groupBy("alarm").agg(F.max("cause").alias("cause")).select(
        "alarm.*", F.col("cause.key").alias("cause_key"), "cause.steps",
        F.col("cause.first.partition").alias("cause_partition"), F.col("cause.first.offset").alias("cause_offset"),
        F.col("cause.first.ts").alias("cause_ts"))
