"""Incidents: alarms that their source systems reported as correlated, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import session
from tidemark.functions import json as J
from tidemark.operators import keys
from tidemark.operators.components import connected
from tidemark.sources import feeds


def incidents(alarms: DataFrame) -> DataFrame:
    """One row per group of linked alarms, named by its least alarm id.

    ``alarms`` is a landed feed. Records with the same integer ``$.id`` are one alarm; those
    without one are left out. ``$.correlatedAlarms`` links an alarm to the listed ids, of
    which those that no alarm has mean nothing. Gives the number of distinct ids, records,
    hosts and critical records, and the first and last time. Alarms without a usable host
    count as alarms but add no host.
    """
    doc = F.col("doc")
    keyed = keys.keyed_facts(feeds.distinct_records(alarms))
    rows = keyed.select(
        J.integer_at(doc, "$.id").alias("id"), F.when(F.col("reason").isNull(), F.col("key")).alias("key"), "ts",
        F.coalesce(J.string_at(doc, "$.perceivedSeverity") == "CRITICAL", F.lit(False)).alias("critical"),
        F.try_variant_get(doc, "$.correlatedAlarms", "array<variant>").alias("listed"),
    ).where("id IS NOT NULL").transform(session.saved)
    known = rows.select(F.col("id").alias("b")).distinct()
    links = (rows.select(F.col("id").alias("a"), F.explode("listed").alias("other"))
             .select("a", J.integer_at(F.col("other"), "$").alias("b")).distinct().join(known, "b", "left_semi"))
    named = rows.join(connected(links), F.col("id") == F.col("node"), "left").withColumn(
        "incident", F.coalesce("component", "id"))
    return named.groupBy("incident").agg(
        F.count_distinct("id").alias("ids"), F.count(F.lit(1)).alias("alarms"), F.count_distinct("key").alias("hosts"),
        F.count_if("critical").alias("critical"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
