"""Enrichment in work groups of even size, with busy hosts spread over several of them.

The hosts are laid end to end, each as long as it has facts, and the line is cut into groups
of equal length. A host lies in the group where it starts. One that is longer than a group is
first broken into small pieces by record position, which lie in their own groups. So no group
gets twice its share, however the facts are distributed, and only busy hosts are split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import session
from tidemark.functions import json as J
from tidemark.operators import asof
from tidemark.plans import enrich
from tidemark.plans.profiles import Profile
from tidemark.plans.queries import Tables
from tidemark.sources import feeds
from tidemark.streaming import tables

#: Pieces that a busy host is broken into for each group there is.
PIECES = 64
#: Parts of the line that are summed up side by side.
PARTS = 256


def _piece(groups: int):
    return F.pmod(F.xxhash64(*feeds.POSITION), F.lit(groups * PIECES)).cast("int")


def work_groups(facts: DataFrame, groups: int) -> tuple[DataFrame, DataFrame]:
    """Where the facts (key and position, each once) of one feed are to be enriched.

    Returns the busy hosts, fewer than ``groups`` of them, and the ``work_group`` of each
    (key, piece). The piece is -1 for a host that is not busy.
    """
    counts = session.saved(facts.groupBy("key", _piece(groups).alias("piece")).agg(F.count(F.lit(1)).alias("facts")))
    all_facts = counts.agg(F.sum("facts")).first()[0] or 1
    busy = (counts.groupBy("key").agg(F.sum("facts").alias("facts"))
            .where(F.col("facts") * groups > all_facts).select("key", F.lit(True).alias("busy")))
    piece = F.when(F.col("busy"), F.col("piece")).otherwise(-1)
    pieces = (counts.join(F.broadcast(busy), "key", "left").groupBy("key", piece.alias("piece"))
              .agg(F.sum("facts").alias("facts"))
              .withColumn("part", F.pmod(F.xxhash64("key", "piece"), F.lit(PARTS))))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = pieces.groupBy("part").agg(F.sum("facts").alias("facts")).select(
        "part", F.coalesce(F.sum("facts").over(earlier.orderBy("part")), F.lit(0)).alias("part_start"))
    inside = F.coalesce(F.sum("facts").over(earlier.partitionBy("part").orderBy("key", "piece")), F.lit(0))
    placed = pieces.withColumn("inside", inside).join(F.broadcast(parts), "part").select(
        "key", "piece", F.expr(f"int((part_start + inside) * {groups} div {all_facts})").alias("work_group"))
    return busy, placed


def enrich_in_groups(inventory: DataFrame, facts: DataFrame, profile: Profile, groups: int) -> DataFrame:
    """The rows of a backfill with the ``work_group`` that enriched each of them.

    The as-of join runs by (work group, host): a busy host's inventory goes to each of its groups.
    """
    keyed = enrich.fact_side(facts, profile, from_marks=False, columns={})
    busy, places = work_groups(keyed, groups)
    places = session.saved(places)
    in_group = F.concat_ws("\0", "work_group", "key")
    piece = F.when(F.col("busy"), _piece(groups)).otherwise(-1)
    dealt = (enrich.fact_side(facts, profile, from_marks=False).join(F.broadcast(busy), "key", "left")
             .withColumn("piece", piece).join(places, ["key", "piece"])
             .select(*feeds.POSITION, "ts", "body", "work_group", F.col("key").alias("host"), in_group.alias("key")))
    dims = (enrich.dimension_side(inventory, profile).join(places.select("key", "work_group").distinct(), "key")
            .withColumn("key", in_group).drop("work_group"))
    rows = asof.attach(asof.asof_join(dealt, dims), profile.target_field, J.SKELETON_JSON)
    return rows.withColumn("key", F.col("host")).select(*enrich.OUTPUT_COLUMNS, "work_group")


def write_balanced(spark: SparkSession, folder: str, path: str, groups: int = 32) -> DataFrame:
    """Enrich all alarms and counters in work groups and write them as the next version at ``path``."""
    t = Tables(spark, folder)
    parts = [enrich_in_groups(t.inventory, facts, t.profile(name), groups)
             for name, facts in (("alarms", t.alarms), ("metrics", t.counters))]
    return tables.replace(reduce(DataFrame.unionByName, parts), path)


def enrich_balanced(spark: SparkSession, folder: str, groups: int = 32) -> DataFrame:
    """How many facts of each host every work group enriched, and how many found a record."""
    rows = write_balanced(spark, folder, session.run_folder(spark, "balanced"), groups)
    return rows.groupBy("topic", "key", "work_group").agg(
        F.count(F.lit(1)).alias("facts"), F.count_if("matched").alias("matched"))
