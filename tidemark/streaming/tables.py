"""Small committed tables for upserts and reruns: versions written whole, then recorded.

Each version is written to a new folder and becomes visible with its commit record, so
readers never see a half-written one and nothing written before is touched. ``foreachBatch``
reuses a batch's id when it retries the batch: the retry commits that version again, with
the same rows. Folders and records are written with Spark's writers, so the table may live
on any storage Spark can write. Old versions stay until the table's owner removes them.

A large table of which each trigger changes a few keys is kept in layers instead: a trigger
appends its rows, readers take the last one per key, and :func:`compact` now and then writes
all layers as the next version.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_RECORD = "version BIGINT, folder STRING"


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(_RECORD).json(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _record(spark: SparkSession, path: str, version: int, folder: str) -> None:
    spark.createDataFrame([(version, folder)], _RECORD).write.mode("append").json(path)


def _latest(spark: SparkSession, path: str, before: int | None = None) -> Row | None:
    commits = _log(spark, f"{path}/_commits")
    if commits is None:
        return None
    if before is not None:
        commits = commits.where(F.col("version") < before)
    return commits.agg(F.max(F.struct("version", "folder")).alias("latest")).first().latest


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    latest = _latest(spark, path, before)
    return None if latest is None else latest.version


def read(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """The latest committed version (optionally the latest older than ``before``)."""
    latest = _latest(spark, path, before)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{latest.folder}")


def commit(df: DataFrame, path: str, version: int, split_by: list[str] | None = None) -> None:
    """Write ``df`` as ``version``, in one folder per value of ``split_by``, then its commit record."""
    folder = f"version-{version}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*split_by or []).parquet(f"{path}/{folder}")
    _record(df.sparkSession, f"{path}/_commits", version, folder)


def replace(df: DataFrame, path: str, split_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and read it back."""
    spark = df.sparkSession
    latest = latest_version(spark, path)
    commit(df, path, 0 if latest is None else latest + 1, split_by)
    return read(spark, path, df.schema)


def _layers(spark: SparkSession, path: str) -> dict[int, str]:
    """The layers on top of the latest version, by trigger, with their folders."""
    base = latest_version(spark, path)
    layers = _log(spark, f"{path}/_layers/{-1 if base is None else base}")
    if layers is None:
        return {}
    # A retried trigger writes its layer again, with the same rows; one of the two counts.
    return {r.version: r.folder for r in layers.groupBy("version").agg(F.max("folder").alias("folder")).collect()}


def has_layer(spark: SparkSession, path: str, version: int) -> bool:
    """Whether trigger ``version`` has added its layer, be it compacted since or not."""
    base = latest_version(spark, path)
    return (base is not None and version <= base) or version in _layers(spark, path)


def append(rows: DataFrame, path: str, version: int) -> None:
    """Add ``rows``, one per key, as the layer of trigger ``version``."""
    spark = rows.sparkSession
    base = latest_version(spark, path)
    base = -1 if base is None else base
    if version <= base:
        return
    folder = f"layer-{version}-{uuid.uuid4().hex[:12]}"
    rows.withColumn("layer", F.lit(version).cast("bigint")).write.parquet(f"{path}/{folder}")
    _record(spark, f"{path}/_layers/{base}", version, folder)


def read_layers(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of all layers, or of those before a trigger, with the trigger as ``layer``.

    Rows that were compacted have layer -1. ``schema`` may leave out columns.
    """
    folders = [f for version, f in _layers(spark, path).items() if before is None or version < before]
    rows = read(spark, path, schema).withColumn("layer", F.lit(-1).cast("bigint"))
    if folders:
        layered = T.StructType([*schema.fields, T.StructField("layer", T.LongType())])
        rows = rows.unionByName(spark.read.schema(layered).parquet(*[f"{path}/{f}" for f in folders]))
    return rows


def read_merged(spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                before: int | None = None) -> DataFrame:
    """The last row per key over the layers of the table, or over those before a trigger."""
    rows = read_layers(spark, path, schema, before)
    last = F.max_by(F.struct(*schema.fieldNames()), "layer").alias("last")
    return rows.groupBy(*[F.col(k).alias(f"{k}_") for k in keys]).agg(last).select("last.*")


def compact(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> None:
    """Write all layers as one version, between triggers; a retry of an earlier one adds nothing."""
    layers = _layers(spark, path)
    if layers:
        commit(read_merged(spark, path, schema, keys), path, max(layers))


def merge_by_key(current: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Insert missing keys and replace existing rows by the incoming row; never delete."""
    kept = current.join(incoming.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(incoming.select(*current.columns))
