"""Landed message feeds: fixed-schema readers, replay and tail positions.

A feed row is one message of a topic: ``topic, partition, offset, ts, msg_key,
value``. The landing may deliver a message more than once; a
(topic, partition, offset) names one message, so every reader here can count
each message once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

MARKS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("start_offset", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
])

PROFILE_COLUMNS = ["profile", "dim_topic", "fact_topic", "out_topic", "dim_key_path",
                   "fact_key_path", "delimiter", "target_field", "dim_start", "fact_start"]
PROFILE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PROFILE_COLUMNS])

POSITION = ["topic", "partition", "offset"]


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed feed files with the fixed record schema (no inference)."""
    return spark.read.format(fmt).schema(FEED_SCHEMA).load(path)


def read_marks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MARKS_SCHEMA).parquet(path)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROFILE_SCHEMA).parquet(path)


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); landed copies are identical."""
    return feed.dropDuplicates(POSITION)


def replay(feed: DataFrame) -> DataFrame:
    """The whole feed from the first offset of every partition, each message once."""
    return distinct_records(feed)


def after_marks(feed: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows at or above their partition's tail mark; partitions without a mark are read whole.

    ``marks`` has one row per topic partition, so its size is bounded by the
    partition count of the topics, not by the data; it is broadcast.
    """
    m = marks.select("topic", "partition", "start_offset").dropDuplicates(["topic", "partition"])
    joined = feed.join(F.broadcast(m), ["topic", "partition"], "left")
    kept = joined.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
    return kept.drop("start_offset")


def tail(feed: DataFrame, marks: DataFrame) -> DataFrame:
    """Each message once, from the position every partition had at first start."""
    return distinct_records(after_marks(feed, marks))


def kafka_options(brokers: str, topic: str, starting: str = "earliest",
                  security: dict[str, str] | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic.

    ``security`` maps client settings such as ``security.protocol``,
    ``ssl.truststore.location`` or ``sasl.jaas.config`` to their values; they
    are passed through with the ``kafka.`` prefix and never logged.
    """
    if starting not in ("earliest", "latest") and not starting.startswith("{"):
        raise ValueError("starting must be 'earliest', 'latest' or a JSON offsets map")
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": "true",
        "includeHeaders": "false",
    }
    for k, v in (security or {}).items():
        opts[k if k.startswith("kafka.") else f"kafka.{k}"] = v
    return opts


def kafka_columns(raw: DataFrame) -> DataFrame:
    """Map Kafka source rows onto the feed columns."""
    return raw.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_stream(spark: SparkSession, brokers: str, topic: str, starting: str = "earliest",
                      security: dict[str, str] | None = None) -> DataFrame:
    """Stream one Kafka topic as feed rows (needs the Kafka connector on the classpath)."""
    raw = spark.readStream.format("kafka").options(
        **kafka_options(brokers, topic, starting, security)).load()
    return kafka_columns(raw)


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed feed files from ``folder`` with the fixed schema.

    ``file_glob`` names a file, a folder of part files, or a pattern for either.
    Each new file is read once; the file source records processed files in the
    query checkpoint, so a restart resumes after the last committed trigger.
    """
    reader = spark.readStream.format("parquet").schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # In braces the name is a pattern; a plain path would have to be a folder.
    return reader.load(f"{folder.rstrip('/')}/{{{file_glob}}}")
