"""What changes for the enriched alarms when their job moves to another profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import enrich
from tidemark.plans.profiles import Profile
from tidemark.plans.queries import Tables
from tidemark.sources import feeds


def changed_records(inventory: DataFrame, facts: DataFrame, old: Profile, new: Profile) -> DataFrame:
    """The facts whose inventory record differs between two profiles, over the whole feeds.

    ``change`` is ``lost``, ``gained`` or ``replaced``. A fact that a profile cannot key has
    no record under it. Only positions are joined and compared, never documents.
    """
    sides = []
    for name, profile in (("old", old), ("new", new)):
        rows = enrich.enrich_columns(inventory, facts, profile).where("matched")
        sides.append(rows.select(*feeds.POSITION, "ts", F.lit(name).alias("side"), "dim_partition", "dim_offset"))
    record = F.struct("dim_partition", "dim_offset")
    both = sides[0].unionByName(sides[1]).groupBy(*feeds.POSITION, "ts").agg(
        *[F.max(F.when(F.col("side") == name, record)).alias(name) for name in ("old", "new")])
    change = F.when(F.col("new").isNull(), "lost").when(F.col("old").isNull(), "gained").otherwise("replaced")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *feeds.POSITION, "ts", change.alias("change"),
        *[F.col(f"{side}.{field}").alias(f"{side}_{field}") for side in ("old", "new") for field in ("dim_partition", "dim_offset")])


def profile_switch_impact(spark: SparkSession, folder: str, old: str = "alarms", new: str = "alarms_local") -> DataFrame:
    """Alarms that lose, gain or change their inventory record when profile ``new`` replaces ``old``."""
    t = Tables(spark, folder)
    return changed_records(t.inventory, t.alarms, t.profile(old), t.profile(new))
