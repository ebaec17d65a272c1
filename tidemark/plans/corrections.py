"""An enriched table that stays right when inventory arrives late.

Each run brings newly landed records. It adds the new facts, and corrects those earlier facts
that lie in the validity interval of a new inventory record: they now match that record. No
other row is read again in full or written. Everything lies under one root folder, in tables
to which every run appends a layer:

* ``dimensions`` and ``facts``: the keyed records so far, each once;
* ``rejects``: each rejected record once, with its reason;
* ``out``: the enriched facts, of which the last layer that has a fact counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import session
from tidemark.operators import asof
from tidemark.plans import enrich
from tidemark.plans.profiles import Profile
from tidemark.plans.queries import Tables
from tidemark.sources import feeds
from tidemark.streaming import tables

_TYPES = {
    "topic": T.StringType(), "partition": T.IntegerType(), "offset": T.LongType(), "ts": T.TimestampType(),
    "matched": T.BooleanType(), "dim_partition": T.IntegerType(), "dim_offset": T.LongType(),
    "added_run": T.IntegerType(), "changed_run": T.IntegerType(), "changes": T.IntegerType(),
}


def _schema(*names: str) -> T.StructType:
    """Columns by name; those without another type are text."""
    return T.StructType([T.StructField(n, _TYPES.get(n, T.StringType())) for n in names])


_FACTS = _schema(*feeds.POSITION, "ts", "key", "body")
_DIMENSIONS = _schema("partition", "offset", "ts", "key", "dim_json")
_REJECTS = _schema("side", *feeds.POSITION, "ts", "reason", "value")
_HISTORY = ("added_run", "changed_run", "changes")
OUTPUT = _schema(*enrich.OUTPUT_COLUMNS, *_HISTORY)


def _new(rows: DataFrame, path: str, schema: T.StructType, position: list[str], run: int) -> tuple[DataFrame, DataFrame]:
    """Append the rows that no earlier run had; returns (earlier rows, new rows)."""
    spark = rows.sparkSession
    earlier = tables.read_layers(spark, path, schema, before=run).drop("layer")
    fresh = rows.select(*schema.fieldNames()).join(earlier.select(*position), position, "left_anti")
    tables.append(fresh.select(*schema.fieldNames()), path, run)
    return earlier, tables.read_layers(spark, path, schema, before=run + 1).where(F.col("layer") == run).drop("layer")


def correct(spark: SparkSession, root: str, run: int, inventory: DataFrame, facts: DataFrame, profile: Profile) -> None:
    """Bring the table under ``root`` up to date with newly landed records, as run ``run``.

    Runs are numbered in rising order. A run that failed is repeated with the same arguments;
    repeating a finished one changes nothing.
    """
    if tables.has_layer(spark, f"{root}/out", run):
        return
    rejected = enrich.rejects(inventory, facts, profile, from_marks=False)
    _new(rejected, f"{root}/rejects", _REJECTS, feeds.POSITION, run)
    old_dims, new_dims = _new(enrich.dimension_side(inventory, profile), f"{root}/dimensions", _DIMENSIONS,
                              ["partition", "offset"], run)
    old_facts, new_facts = _new(enrich.fact_side(facts, profile, from_marks=False), f"{root}/facts", _FACTS,
                                feeds.POSITION, run)

    added = asof.attach(asof.asof_join(new_facts, old_dims.unionByName(new_dims)), profile.target_field)
    number = F.lit(run)
    added = added.select(*enrich.OUTPUT_COLUMNS, number.alias("added_run"), number.alias("changed_run"),
                         F.lit(0).alias("changes"))

    # Only keys with new inventory can change, and only between a new record and the next one.
    keys = new_dims.select("key").distinct()
    marked = old_dims.join(keys, "key", "left_semi").withColumn("is_new", F.lit(False)).unionByName(
        new_dims.withColumn("is_new", F.lit(True)))
    intervals = asof.versions(marked).where("is_new").select(
        "key", F.col("ts").alias("since"), F.col("next_ts").alias("until"), F.col("partition").alias("dim_partition"),
        F.col("offset").alias("dim_offset"), "dim_json")
    inside = (F.col("ts") >= F.col("since")) & (F.col("until").isNull() | (F.col("ts") < F.col("until")))
    moved = asof.attach(old_facts.join(intervals, "key").where(inside).withColumn("matched", F.lit(True)), profile.target_field)
    before = tables.read_merged(spark, f"{root}/out", _schema(*feeds.POSITION, *_HISTORY), feeds.POSITION, before=run)
    corrected = moved.join(before, feeds.POSITION).withColumn("changed_run", number).withColumn(
        "changes", F.col("changes") + 1).select(*OUTPUT.fieldNames())
    tables.append(added.unionByName(corrected), f"{root}/out", run)


def corrected(spark: SparkSession, root: str) -> DataFrame:
    """The enriched table after the latest run."""
    return tables.read_merged(spark, f"{root}/out", OUTPUT, feeds.POSITION)


def job_alarms_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """The alarm table over five runs in which inventory lands one file behind the alarms."""
    t = Tables(spark, folder)
    profile, root = t.profile("alarms"), session.run_folder(spark, "corrected")
    nothing = spark.createDataFrame([], feeds.FEED_SCHEMA)
    for run in range(1, 6):
        inventory = t.feed(f"inventory_landing_{run - 1}") if run > 1 else nothing
        alarms = t.feed(f"alarm_landing_{run}") if run < 5 else nothing
        correct(spark, root, run, inventory, alarms, profile)
    return corrected(spark, root)
