"""Decoding and keying of feed records, with reject reasons instead of failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J

DIM_PATH = "$.topology.HOSTNAME"
ALARM_PATH = "$.alarmedObjectId"
COUNTER_PATH = "$.additionalDn"
DELIMITER = "/"

REASONS = ("malformed", "key_missing", "key_null", "key_not_string", "no_delimiter")


def decoded(feed: DataFrame) -> DataFrame:
    """Add ``doc``: the payload as a VARIANT object, null when not exactly one JSON object."""
    return J.with_doc(feed)


def with_dimension_key(df: DataFrame, path: str = DIM_PATH) -> DataFrame:
    """Add ``key`` and ``reason`` to decoded inventory rows (see :func:`J.dimension_key`)."""
    key, reason = J.dimension_key(F.col("doc"), path)
    return df.withColumn("reason", reason).withColumn("key", key)


def with_fact_key(df: DataFrame, path: str = ALARM_PATH, delimiter: str = DELIMITER) -> DataFrame:
    """Add ``key`` and ``reason`` to decoded fact rows (see :func:`J.fact_key`)."""
    key, reason = J.fact_key(F.col("doc"), path, delimiter)
    return df.withColumn("reason", reason).withColumn("key", key)


def keyed_dimensions(records: DataFrame, path: str = DIM_PATH) -> DataFrame:
    """Decoded and keyed dimension records (all of them; filter ``reason`` to split)."""
    return with_dimension_key(decoded(records), path)


def keyed_facts(records: DataFrame, path: str = ALARM_PATH,
                delimiter: str = DELIMITER) -> DataFrame:
    """Decoded and keyed fact records (all of them; filter ``reason`` to split)."""
    return with_fact_key(decoded(records), path, delimiter)


def usable(keyed: DataFrame) -> DataFrame:
    """Records with a key; rejected ones never reach the lookup or the output."""
    return keyed.where(F.col("reason").isNull())
