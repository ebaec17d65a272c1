"""Health of the landed feeds: copies, gaps, lateness, progress, skew and payload shape.

Checks that follow a partition in offset order split each topic partition
into offset blocks: rows are windowed per block, and only per-block summaries
(one row per block) are windowed per partition to carry state across block
borders. A single huge topic partition therefore never lands in one task.
"""

from __future__ import annotations

import json
import sys
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import session
from tidemark.functions import json as J
from tidemark.operators import keys
from tidemark.sources import feeds

# The Python helpers below run on executors; ship their code with the task so
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OFFSET_BLOCK = 1 << 20

CHECKS = ["null_topic", "null_partition", "null_offset", "null_ts", "negative_offset",
          "negative_partition", "conflicting_copy", "foreign_topic"]


def _content_hash(*cols):
    """A 64-bit and a 32-bit hash of the columns, with null markers so nulls compare equal."""
    flags = [F.col(c).isNull() for c in cols]
    parts = [F.col(c) for c in cols] + flags
    return F.xxhash64(*parts), F.hash(*parts)


def landed_repeats(feed: DataFrame) -> DataFrame:
    """(topic, partition, offset) that occur on more than one row, and whether copies differ."""
    h64, h32 = _content_hash("ts", "msg_key", "value")
    g = (feed.select(*feeds.POSITION, h64.alias("h64"), h32.alias("h32"))
         .groupBy(*feeds.POSITION)
         .agg(F.count(F.lit(1)).alias("copies"),
              ((F.min("h64") != F.max("h64")) | (F.min("h32") != F.max("h32"))).alias("conflicting")))
    return g.where(F.col("copies") > 1)


def validation(feed: DataFrame, table_name: str) -> DataFrame:
    """Violations per check for one landed feed table (a row per check, zero included)."""
    top = (feed.groupBy("topic").count()
           .agg(F.max_by("topic", F.struct("count", F.col("topic").isNull(), F.lit(0)))))
    common = top.scalar()
    repeats = landed_repeats(feed).where("conflicting").agg(F.coalesce(F.sum("copies"), F.lit(0)))
    counts = feed.agg(
        F.count(F.when(F.col("topic").isNull(), 1)).alias("null_topic"),
        F.count(F.when(F.col("partition").isNull(), 1)).alias("null_partition"),
        F.count(F.when(F.col("offset").isNull(), 1)).alias("null_offset"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("null_ts"),
        F.count(F.when(F.col("offset") < 0, 1)).alias("negative_offset"),
        F.count(F.when(F.col("partition") < 0, 1)).alias("negative_partition"),
        F.count(F.when(~F.col("topic").eqNullSafe(common), 1)).alias("foreign_topic"),
    ).withColumn("conflicting_copy", repeats.scalar().cast("bigint"))
    stacked = ", ".join(f"'{c}', {c}" for c in CHECKS)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(CHECKS)}, {stacked}) AS (check_name, violations)"))


def assert_valid(report: DataFrame, allowed=("conflicting_copy",)) -> None:
    """Raise when a validation report has violations of a check not in ``allowed``."""
    bad = report.where((F.col("violations") > 0) & ~F.col("check_name").isin(*allowed)).limit(20)
    rows = bad.collect()
    if rows:
        detail = ", ".join(f"{r.table_name}.{r.check_name}={r.violations}" for r in rows)
        raise ValueError(f"feed validation failed: {detail}")


def _blocks(feed: DataFrame) -> DataFrame:
    return feed.withColumn("blk", F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)).cast("bigint"))


def offset_gaps(feed: DataFrame) -> DataFrame:
    """Maximal runs of absent offsets between each partition's least and greatest offset."""
    b = _blocks(feed.select("topic", "partition", "offset"))
    w = Window.partitionBy("topic", "partition", "blk").orderBy("offset")
    inner = (b.select("topic", "partition", "offset", F.lead("offset").over(w).alias("nxt"))
             .where(F.col("nxt") > F.col("offset") + 1)
             .select("topic", "partition", (F.col("offset") + 1).alias("gap_start"),
                     (F.col("nxt") - 1).alias("gap_end")))
    bounds = b.groupBy("topic", "partition", "blk").agg(F.min("offset").alias("lo"),
                                                       F.max("offset").alias("hi"))
    wb = Window.partitionBy("topic", "partition").orderBy("blk")
    across = (bounds.select("topic", "partition", "hi", F.lead("lo").over(wb).alias("nlo"))
              .where(F.col("nlo") > F.col("hi") + 1)
              .select("topic", "partition", (F.col("hi") + 1).alias("gap_start"),
                      (F.col("nlo") - 1).alias("gap_end")))
    gaps = inner.unionByName(across)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def late_records(feed: DataFrame) -> DataFrame:
    """Records whose ts is older than the greatest ts at lower offsets of their partition."""
    b = _blocks(feed.select("topic", "partition", "offset", "ts"))
    w = Window.partitionBy("topic", "partition", "blk").orderBy("offset")
    before = w.rangeBetween(Window.unboundedPreceding, -1)
    rows = b.select("*", F.max("ts").over(before).alias("hi_in"),
                    F.lag("offset").over(w).alias("prev_off"))
    rows = rows.where(F.col("prev_off").isNull() | (F.col("prev_off") != F.col("offset")))
    per_blk = b.groupBy("topic", "partition", "blk").agg(F.max("ts").alias("bmax"))
    wb = (Window.partitionBy("topic", "partition").orderBy("blk")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_blk.select("topic", "partition", "blk", F.max("bmax").over(wb).alias("hi_before"))
    joined = rows.join(carry, ["topic", "partition", "blk"], "left")
    high = F.greatest("hi_in", "hi_before")
    late = joined.where(F.col("ts") < high)
    lateness = F.unix_micros(high) - F.unix_micros(F.col("ts"))
    return late.select("topic", "partition", "offset", "ts", lateness.alias("lateness_us"))


def freshness(feed: DataFrame, marks: DataFrame) -> DataFrame:
    """Per partition: records, offset and ts range, tail mark, records at or after it."""
    rec = feeds.distinct_records(feed.select("topic", "partition", "offset", "ts"))
    m = marks.select("topic", "partition", "start_offset").dropDuplicates(["topic", "partition"])
    rec = rec.join(F.broadcast(m), ["topic", "partition"], "left")
    after = F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    return rec.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
        F.first("start_offset").alias("start_offset"),
        F.count(F.when(after, 1)).alias("after_mark"))


def _small_distinct(df: DataFrame) -> DataFrame:
    """Each record once, after parsing: landed copies are identical, so are their derived
    columns, and de-duplicating those small rows shuffles no payloads."""
    return df.distinct()


def keyed_positions(feed: DataFrame, side: str, path: str, delimiter: str = "/") -> DataFrame:
    """Each record once with its key (null when rejected): topic, partition, offset, ts, key."""
    rec = feed.select(*feeds.POSITION, "ts", "value")
    k = keys.keyed_dimensions(rec, path) if side == "dimension" else \
        keys.keyed_facts(rec, path, delimiter)
    return _small_distinct(k.select("topic", "partition", "offset", "ts", "key"))


def partition_skew(keyed: DataFrame) -> DataFrame:
    """Per partition: records, keyed records, distinct keys and the top key's share."""
    per_key = keyed.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("n"))
    has = F.col("key").isNotNull()
    agg = per_key.groupBy("topic", "partition").agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(has, F.col("n"))), F.lit(0)).alias("keyed"),
        F.count(F.when(has, 1)).alias("keys"),
        F.max(F.when(has, F.col("n"))).alias("top"))
    share = F.when(F.col("keyed") > 0, F.col("top") / F.col("keyed"))
    return agg.select("topic", "partition", "records", "keyed", "keys", share.alias("top_share"))


def hot_keys(keyed: DataFrame, k: int = 20) -> DataFrame:
    """Per topic the ``k`` keys with most records (ties by key), with their share."""
    per_key = (keyed.where(F.col("key").isNotNull())
               .groupBy("topic", "key").agg(F.count(F.lit(1)).alias("facts")))
    w = Window.partitionBy("topic").orderBy(F.col("facts").desc(), F.col("key"))
    ranked = per_key.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
    totals = per_key.groupBy("topic").agg(F.sum("facts").alias("total"))
    return (ranked.join(totals, "topic")
            .select("topic", "key", F.col("rank").cast("int").alias("rank"), "facts",
                    (F.col("facts") / F.col("total")).alias("share")))


def decode_report(feed: DataFrame) -> DataFrame:
    """Per record: 'object' or 'malformed', and the number of distinct top-level names."""
    d = J.with_doc(feed.select(*feeds.POSITION, "value"))
    n = F.size(F.map_keys(F.col("doc").try_cast("map<string,variant>")))
    return _small_distinct(d.select(
        *feeds.POSITION,
        F.when(F.col("doc").isNotNull(), "object").otherwise("malformed").alias("status"),
        F.when(F.col("doc").isNotNull(), n).cast("int").alias("field_count")))


def path_report(feed: DataFrame, path: str) -> DataFrame:
    """Per record: JSON kind at ``path`` ('absent' when not found; null when malformed) and its text."""
    d = J.with_doc(feed.select(*feeds.POSITION, "value"))
    v = J.extract(F.col("doc"), path)
    kind = (F.when(F.col("doc").isNull(), F.lit(None).cast("string"))
            .when(v.isNull(), F.lit("absent"))
            .otherwise(J.json_kind(v)))
    return _small_distinct(d.select(*feeds.POSITION, kind.alias("kind"),
                                    J.string_at(F.col("doc"), path).alias("text")))


def key_report(feed: DataFrame, side: str, path: str, delimiter: str = "/") -> DataFrame:
    rec = feed.select(*feeds.POSITION, "value")
    k = keys.keyed_dimensions(rec, path) if side == "dimension" else \
        keys.keyed_facts(rec, path, delimiter)
    return _small_distinct(k.select(*feeds.POSITION, "key", "reason"))


def encode_report(feed: DataFrame) -> DataFrame:
    """Compact text of every document: as written, or encoded anew where a field name repeats.

    Numbers stay as written either way.
    """
    d = J.with_doc(feeds.distinct_records(feed).select(*feeds.POSITION, "value"))
    d = d.where(F.col("doc").isNotNull())
    repeats = _name_count(F.col("value")) > _name_count(J.encode(F.col("doc")))
    return d.select(*feeds.POSITION, F.when(repeats, J.exact_text(J.exact(F.col("value")))).otherwise(J.compact(F.col("value"))).alias("json"))


def field_profile(feed: DataFrame) -> DataFrame:
    """Field paths of the documents of each topic (through objects only) and their JSON kinds.

    Paths are found level by level: the fields of all objects of a level are counted, and
    only those that are objects again are kept for the next, until none is left.
    """
    docs = J.with_doc(feeds.distinct_records(feed).select(*feeds.POSITION, "value"))
    level = docs.where(F.col("doc").isNotNull()).select(
        "topic", F.lit("").alias("prefix"), F.col("doc").alias("v"))
    kind = J.json_kind(F.col("v"))
    counts = [F.count(F.when(kind == k, 1)).alias(name) for k, name in
              [("null", "nulls"), ("string", "strings"), ("number", "numbers"),
               ("boolean", "booleans"), ("object", "objects"), ("array", "arrays")]]
    found = []
    while not found or not level.isEmpty():
        fields = feed.sparkSession.sql(
            "SELECT l.topic, l.prefix || e.key AS path, e.value AS v "
            "FROM {level} l, LATERAL variant_explode(l.v) e", level=level)
        found.append(fields.groupBy("topic", "path").agg(F.count(F.lit(1)).alias("records"), *counts))
        level = session.saved(fields.where(kind == "object").select(
            "topic", F.concat("path", F.lit(".")).alias("prefix"), "v"))
    return reduce(DataFrame.unionByName, found)


# A member name: a JSON string literal followed by a colon. Every string
# literal is matched left to right, so names are never found inside strings.
_NAME_OR_STRING = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")([ \t\n\r]*:)?'


def _name_count(text):
    found = F.regexp_extract_all(text, F.lit(_NAME_OR_STRING), 2)
    return F.size(F.filter(found, lambda s: s != ""))


def _duplicates_in(text: str):
    """Repeated names per object of one JSON text: (sorted names, extra occurrences)."""
    names: set[str] = set()
    extra = 0

    def hook(pairs):
        nonlocal extra
        seen: dict[str, int] = {}
        for k, _ in pairs:
            seen[k] = seen.get(k, 0) + 1
        for k, c in seen.items():
            if c > 1:
                names.add(k)
                extra += c - 1
        return dict(pairs)

    try:
        json.loads(text, object_pairs_hook=hook)
    except ValueError:
        return [], 0
    return sorted(names), extra


_DUP_SCHEMA = T.StructType([T.StructField("names", T.ArrayType(T.StringType())),
                            T.StructField("occurrences", T.IntegerType())])


def _duplicate_names_batch(texts: pd.Series) -> pd.DataFrame:
    res = [_duplicates_in(t) for t in texts]
    return pd.DataFrame({"names": [r[0] for r in res], "occurrences": [r[1] for r in res]})


# Marked non-deterministic so the optimizer keeps the call above the candidate
# filter instead of pushing the result filter (and the Python call) below it.
_duplicate_names = F.pandas_udf(_duplicate_names_batch, _DUP_SCHEMA).asNondeterministic()


def duplicate_names(feed: DataFrame) -> DataFrame:
    """Records whose JSON repeats a field name inside one object, at any depth.

    A JVM-side count of member names in the raw text against the same count in
    the re-encoded document (where repeats are already merged) selects the
    few candidate records; only those are walked in Python to list the names.
    """
    d = J.with_doc(feed.select(*feeds.POSITION, "value"))
    d = d.where(F.col("doc").isNotNull())
    cand = d.where(_name_count(F.col("value")) > _name_count(J.encode(F.col("doc"))))
    # Only the few candidates are de-duplicated (and shuffled with their payload).
    cand = feeds.distinct_records(cand.select(*feeds.POSITION, "value"))
    found = cand.select(*feeds.POSITION, _duplicate_names(F.col("value")).alias("d"))
    return (found.where(F.col("d.occurrences") > 0)
            .select(*feeds.POSITION, "d.names", "d.occurrences"))


def value_problems(feed: DataFrame, path: str = "$.value") -> DataFrame:
    """Counter records whose value is absent, JSON null or not a number."""
    d = J.with_doc(feed.select(*feeds.POSITION, "value"))
    d = d.where(F.col("doc").isNotNull())
    v = J.extract(F.col("doc"), path)
    problem = F.when(v.isNull(), "absent").otherwise(J.json_kind(v))
    return _small_distinct(d.select(*feeds.POSITION, problem.alias("problem"))
                           .where(F.col("problem") != "number"))


def repeated_ids(feed: DataFrame, path: str = "$.id") -> DataFrame:
    """Integer ids found in two or more distinct records, with distinct payload counts."""
    d = J.with_doc(feed.select(*feeds.POSITION, "ts", "value"))
    d = d.select(*feeds.POSITION, "ts", J.integer_at(F.col("doc"), path).alias("id"),
                 F.xxhash64("value").alias("h64"), F.hash("value").alias("h32"),
                 F.length("value").alias("len"))
    d = feeds.distinct_records(d.where(F.col("id").isNotNull()))
    return (d.groupBy("id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("h64", "h32", "len").alias("payloads"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .where(F.col("records") >= 2))
