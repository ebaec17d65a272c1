"""The enrichment stream with patience: facts wait for inventory that arrives late.

A fact is held back for a set time before it is emitted, once and for good, with the record
that was current at its own time among all records read by then. So every record a host ever
had is kept, and so is each waiting fact. Hosts are handled in groups, as a call per host would
cost more than its few rows. A timer wakes the groups with waiting facts in every trigger,
whether it brought them new rows or not.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from tidemark import session
from tidemark.functions import json as J
from tidemark.plans.profiles import Profile
from tidemark.plans.queries import Tables
from tidemark.sources import feeds
from tidemark.streaming import enrich as live

# The processor runs on executors; ship its code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = T.StructType([*live.OUTPUT_SCHEMA.fields, T.StructField("trigger", T.IntegerType())])

#: A time in microseconds after every fact: nothing waits any longer.
EVERYTHING = 1 << 62

_VERSION = ["at", "partition", "offset", "payload"]
_VERSIONS = "versions ARRAY<STRUCT<at: BIGINT, partition: INT, offset: BIGINT, payload: STRING>>"
_FACT = "at BIGINT, partition INT, offset BIGINT, payload STRING, topic STRING, key STRING"
_EMITTED = ("topic STRING, partition INT, offset BIGINT, at BIGINT, key STRING, matched BOOLEAN, "
            "dim_partition INT, dim_offset BIGINT, value STRING")


class PatientProcessor(StatefulProcessor):
    """Holds the facts of a group of keys until they are due, then matches them by time."""

    def __init__(self, due: int, default_json: str):
        self.due = due
        self.default_json = default_json

    def init(self, handle) -> None:
        self.handle = handle
        self.versions = handle.getMapState("versions", "key STRING", _VERSIONS)
        self.waiting = handle.getListState("waiting", _FACT)

    def _held(self, name: str) -> list[tuple]:
        held = self.versions.getValue((name,))
        return [tuple(v) for v in held[0]] if held else []

    def handleInputRows(self, key, rows, timerValues):
        scheduled = self.waiting.exists()
        added = defaultdict(list)
        for part in rows:
            is_fact = part["side"] == 1
            for name, *version in part.loc[~is_fact, ["key", *_VERSION]].itertuples(index=False, name=None):
                added[name].append(tuple(version))
            facts = part.loc[is_fact, [*_VERSION, "topic", "key"]]
            if len(facts):
                self.waiting.appendList(list(facts.itertuples(index=False, name=None)))
        known = bool(added) and self.versions.exists()
        for name, versions in added.items():
            self.versions.updateValue((name,), ((self._held(name) if known else []) + versions,))
        if not scheduled and self.waiting.exists():
            # Timers are looked at after the rows, so one of the past still rings in this trigger.
            self.handle.registerTimer(1)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        due, later = [], []
        for fact in self.waiting.get():
            (due if fact[0] <= self.due else later).append(tuple(fact))
        if later:
            self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + 1)
        if not due:
            return
        if later:
            self.waiting.put(later)
        else:
            self.waiting.clear()
        facts = pd.DataFrame(due, columns=[*_VERSION, "topic", "key"])
        at = facts["at"].to_numpy()
        found = [(None, None, None, self.default_json)] * len(facts)
        known = self.versions.exists()
        for name, places in facts.groupby("key").indices.items() if known else ():
            versions = sorted(self._held(name))
            current = np.searchsorted(np.array([v[0] for v in versions], np.int64), at[places], side="right") - 1
            for place, k in zip(places, current, strict=True):
                if k >= 0:
                    found[place] = versions[k]
        yield pd.DataFrame({
            "topic": facts["topic"],
            "partition": facts["partition"].astype("int32"),
            "offset": facts["offset"],
            "at": facts["at"],
            "key": facts["key"],
            "matched": [v[0] is not None for v in found],
            "dim_partition": pd.array([v[1] for v in found], "Int32"),
            "dim_offset": pd.array([v[2] for v in found], "Int64"),
            "value": [text + v[3] + "}" for text, v in zip(facts["payload"], found, strict=True)],
        })

    def close(self) -> None:
        pass


def enrich_patiently(keyed: DataFrame, due: int, default_json: str = J.SKELETON_JSON,
                     slices: int = live.SLICES) -> DataFrame:
    """Emit the facts of a keyed stream whose time, in microseconds, is at most ``due``.

    All others stay in the checkpoint for a later start with a greater ``due``.
    """
    live.configure(keyed.sparkSession)
    rows = live.dealt(keyed, slices).withColumn("at", F.unix_micros("ts"))
    emitted = rows.groupBy("key_group", "slice").transformWithStateInPandas(
        statefulProcessor=PatientProcessor(due, default_json),
        outputStructType=_EMITTED, outputMode="Append", timeMode="ProcessingTime")
    return emitted.withColumn("ts", F.timestamp_micros("at")).select(*live.OUTPUT_SCHEMA.names)


def run_trigger(inventory: DataFrame, facts: DataFrame, profile: Profile, marks: DataFrame | None,
                root: str, trigger: int, due: int) -> None:
    """Read what is new in both streams and emit what is due, as trigger number ``trigger``.

    Output goes to ``root/out``; waiting facts, records and progress stay in ``root/checkpoint``.
    Without new rows nothing is emitted.
    """
    spark = facts.sparkSession
    out = enrich_patiently(live.keyed_union(inventory, facts, profile, marks), due)
    # Timers alone would keep asking for another trigger, and the query would never end.
    setting = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        query = (out.withColumn("trigger", F.lit(trigger)).writeStream.format("parquet")
                 .option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint")
                 .outputMode("append").trigger(availableNow=True).start())
    finally:
        spark.conf.set(setting, before)
    query.awaitTermination()


def enrich_waiting_stream(spark: SparkSession, folder: str,
                          wait: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """New alarms, each held back for ``wait``, over inventory that lands one file behind them.

    The clock is the landing time of the alarm files. The last trigger brings inventory only
    and emits all that still wait.
    """
    session.prepare(spark)
    t = Tables(spark, folder)
    root, profile, last = session.run_folder(spark, "waiting"), t.profile("alarms"), 5
    for trigger in range(1, last + 1):
        due = EVERYTHING
        if trigger < last:
            landed = spark.read.parquet(feeds.table_path(folder, f"alarm_landing_{trigger}"))
            clock = landed.agg(F.unix_micros(F.max("landed_at"))).first()[0]
            due = -EVERYTHING if clock is None else clock - wait // dt.timedelta(microseconds=1)
        # There is no inventory file 0 and no alarm file 5: these patterns match nothing.
        sources = live.file_sources(spark, folder, f"inventory_landing_{trigger - 1}.parquet",
                                    f"alarm_landing_{trigger}.parquet")
        run_trigger(*sources, profile, t.marks, root, trigger, due)
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{root}/out")
