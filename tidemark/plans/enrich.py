"""The enrichment job as one batch plan: key both feeds, as-of join, attach, quarantine.

Every fact keeps its own columns (``topic, partition, offset, ts``) plus
``key``, ``matched``, ``dim_partition``, ``dim_offset`` and the enriched
``value`` text. Streaming runs the same keying expressions (see
:mod:`tidemark.streaming.enrich`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.operators import asof
from tidemark.plans.profiles import Profile
from tidemark.sources import feeds

OUTPUT_COLUMNS = ["topic", "partition", "offset", "ts", "key", "matched",
                  "dim_partition", "dim_offset", "value"]

# Reasons that stop a strict run: facts whose key is null, not a string or has no
# delimiter, and dimensions whose key is not a string.
STRICT_FACT_REASONS = ("key_null", "key_not_string", "no_delimiter")
STRICT_DIM_REASONS = ("key_not_string",)


def _read_side(feed: DataFrame, topic: str, start: str, marks: DataFrame | None) -> DataFrame:
    rows = feed.where(F.col("topic") == topic)
    if start == "latest" and marks is not None:
        rows = feeds.after_marks(rows, marks)
    return rows


def _strict(reason, side: str, bad: tuple[str, ...]):
    msg = F.concat(F.lit(f"bad {side} key at topic="), F.col("topic"),
                   F.lit(" partition="), F.col("partition").cast("string"),
                   F.lit(" offset="), F.col("offset").cast("string"),
                   F.lit(" reason="), reason)
    return F.when(reason.isin(*bad), F.raise_error(msg)).otherwise(reason)


def dimension_side(inventory: DataFrame, profile: Profile, marks: DataFrame | None = None,
                   strict: bool = False, columns: dict | None = None) -> DataFrame:
    """Keyed dimension records, each once: ``key, partition, offset, ts`` + ``columns``.

    ``columns`` maps names to expressions over the decoded ``doc``; by default
    the document text as received, ``dim_json``.
    """
    if columns is None:
        columns = {"dim_json": J.as_received(F.col("value"))}
    rows = _read_side(inventory, profile.dim_topic, profile.dim_start, marks)
    key, reason = J.dimension_key(F.col("doc"), profile.dim_key_path)
    staged = J.with_doc(rows.select("topic", "partition", "offset", "ts", "value"))
    staged = staged.select("*", reason.alias("reason"), key.alias("key"))
    if strict:
        staged = staged.withColumn("reason", _strict(F.col("reason"), "dimension",
                                                     STRICT_DIM_REASONS))
    keyed = staged.where(F.col("reason").isNull() & F.col("key").isNotNull()).select(
        "topic", "partition", "offset", "ts", "key", *[c.alias(n) for n, c in columns.items()])
    # Landed copies are identical, so their derived rows are too: a plain
    # distinct (hash aggregate, no sort) removes them.
    return keyed.distinct().drop("topic")


def fact_side(facts: DataFrame, profile: Profile, marks: DataFrame | None = None,
              strict: bool = False, from_marks: bool = True, columns: dict | None = None,
              sample=None, once: bool = True) -> DataFrame:
    """Keyed fact records, each once: ``topic, partition, offset, ts, key`` + ``columns``.

    By default ``columns`` is ``body``, the fact document without its
    top-level target field. ``sample`` is an optional predicate over the
    record position applied before any payload is parsed. Landed copies stay
    in if ``once`` is false, for a join that drops them itself.
    """
    if columns is None:
        columns = {"body": J.body_without(F.col("doc"), profile.target_field, F.col("value"))}
    start = profile.fact_start if from_marks else "earliest"
    rows = _read_side(facts, profile.fact_topic, start, marks)
    if sample is not None:
        rows = rows.where(sample)
    key, reason = J.fact_key(F.col("doc"), profile.fact_key_path, profile.delimiter)
    staged = J.with_doc(rows.select("topic", "partition", "offset", "ts", "value"))
    staged = staged.select("*", reason.alias("reason"), key.alias("key"))
    if strict:
        staged = staged.withColumn("reason", _strict(F.col("reason"), "fact",
                                                     STRICT_FACT_REASONS))
    keyed = staged.where(F.col("reason").isNull() & F.col("key").isNotNull()).select(
        "topic", "partition", "offset", "ts", "key", *[c.alias(n) for n, c in columns.items()])
    return keyed.distinct() if once else keyed


def enrich(inventory: DataFrame, facts: DataFrame, profile: Profile,
           marks: DataFrame | None = None, *, from_marks: bool = True, strict: bool = False,
           default_json: str = J.SKELETON_JSON,
           bucket_seconds: int = asof.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per keyed fact, enriched with the dimension current at its ``ts``."""
    dims = dimension_side(inventory, profile, marks, strict)
    f = fact_side(facts, profile, marks, strict, from_marks, once=False)
    joined = asof.asof_join(f, dims, bucket_seconds, copies=True)
    out = asof.attach(joined, profile.target_field, default_json)
    return out.select(*OUTPUT_COLUMNS)


def enrich_columns(inventory: DataFrame, facts: DataFrame, profile: Profile,
                   marks: DataFrame | None = None, *, from_marks: bool = False,
                   dim_columns: dict | None = None, fact_columns: dict | None = None,
                   sample=None, bucket_seconds: int = asof.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The as-of join carrying chosen attributes instead of whole documents.

    Reports that need a few fields of the attached record read them once per
    inventory version, not once per enriched fact. Output: ``topic, partition,
    offset, ts, key, matched, dim_partition, dim_offset, dim_ts`` plus the
    requested columns (dimension columns are null on a miss).
    """
    dims = dimension_side(inventory, profile, marks, columns=dim_columns or {})
    f = fact_side(facts, profile, marks, from_marks=from_marks, columns=fact_columns or {},
                  sample=sample, once=False)
    return asof.asof_join(f, dims, bucket_seconds, copies=True)


def rejects(inventory: DataFrame, facts: DataFrame, profile: Profile,
            marks: DataFrame | None = None, *, from_marks: bool = True) -> DataFrame:
    """Every record the job reads but cannot key: side, position, ts, reason, raw value."""
    d = J.with_doc(_read_side(inventory, profile.dim_topic, profile.dim_start, marks))
    _, d_reason = J.dimension_key(F.col("doc"), profile.dim_key_path)
    d = d.select(F.lit("dimension").alias("side"), "topic", "partition", "offset", "ts",
                 d_reason.alias("reason"), "value")
    start = profile.fact_start if from_marks else "earliest"
    f = J.with_doc(_read_side(facts, profile.fact_topic, start, marks))
    _, f_reason = J.fact_key(F.col("doc"), profile.fact_key_path, profile.delimiter)
    f = f.select(F.lit("fact").alias("side"), "topic", "partition", "offset", "ts",
                 f_reason.alias("reason"), "value")
    both = d.unionByName(f).where(F.col("reason").isNotNull())
    return feeds.distinct_records(both)


_SEP = "\u0000"


def _profile_rows(rows: DataFrame, marks: DataFrame | None, parts: list) -> DataFrame:
    """One row per (record, applicable profile): ``profile, key, reason`` + payload column.

    ``parts`` lists, per profile, ``(profile, topic, start, key, reason, payload)``
    expressions over the decoded ``doc``. Each record is parsed once whatever
    the number of profiles.
    """
    if marks is not None:
        m = marks.select("topic", "partition", "start_offset").dropDuplicates(["topic", "partition"])
        rows = rows.join(F.broadcast(m), ["topic", "partition"], "left")
        after = F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    else:
        after = F.lit(True)
    topics = sorted({t for _, t, *_ in parts})
    staged = J.with_doc(rows.where(F.col("topic").isin(*topics))
                        .select("topic", "partition", "offset", "ts", "value", after.alias("after")))
    options = [F.when((F.col("topic") == topic) & (F.lit(start == "earliest") | F.col("after")),
                      F.struct(F.lit(name).alias("profile"), key.alias("key"),
                               reason.alias("reason"), payload.alias("payload")))
               for name, topic, start, key, reason, payload in parts]
    per = staged.select("topic", "partition", "offset", "ts",
                        F.explode(F.filter(F.array(*options), lambda x: x.isNotNull())).alias("p"))
    return per.select("topic", "partition", "offset", "ts", "p.*")


def enrich_all(inventory: DataFrame, facts: DataFrame, profiles_: list[Profile],
               marks: DataFrame | None = None, *, default_json: str = J.SKELETON_JSON,
               bucket_seconds: int = asof.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every profile in one plan: ``profile`` + the columns of :func:`enrich`.

    Each record of a feed is parsed once and keyed for every profile that
    reads its topic; a single as-of join on (profile, key) then serves all
    profiles, so adding a profile adds no scan, parse or shuffle.
    """
    doc = F.col("doc")
    dim_parts, fact_parts = [], []
    for p in profiles_:
        k, r = J.dimension_key(doc, p.dim_key_path)
        dim_parts.append((p.profile, p.dim_topic, p.dim_start, k, r, J.as_received(F.col("value"))))
        k, r = J.fact_key(doc, p.fact_key_path, p.delimiter)
        fact_parts.append((p.profile, p.fact_topic, p.fact_start, k, r,
                           J.body_without(doc, p.target_field, F.col("value"))))
    composite = F.concat_ws(_SEP, "profile", "key")
    dims = (_profile_rows(inventory, marks, dim_parts)
            .where(F.col("reason").isNull() & F.col("key").isNotNull())
            .select("partition", "offset", "ts", composite.alias("key"),
                    F.col("payload").alias("dim_json"))
            .distinct())
    fs = (_profile_rows(facts, marks, fact_parts)
          .where(F.col("reason").isNull() & F.col("key").isNotNull())
          .select("topic", "partition", "offset", "ts", "profile", composite.alias("key"),
                  F.col("key").alias("plain_key"), F.col("payload").alias("body")))
    joined = asof.asof_join(fs, dims, bucket_seconds, copies=True)
    attached = F.coalesce(F.col("dim_json"), F.lit(default_json))
    by_target: dict[str, list[str]] = {}
    for p in profiles_:
        by_target.setdefault(p.target_field, []).append(p.profile)
    value = None
    for target, names in by_target.items():
        part = J.append_field(F.col("body"), target, attached)
        value = part if value is None else F.when(F.col("profile").isin(*names), part).otherwise(value)
    return joined.select("profile", "topic", "partition", "offset", "ts",
                         F.col("plain_key").alias("key"), "matched", "dim_partition",
                         "dim_offset", value.alias("value"))


def reason_counts_all(inventory: DataFrame, facts: DataFrame, profiles_: list[Profile],
                      marks: DataFrame | None = None) -> DataFrame:
    """Records read per profile, side and reason ('keyed' for usable ones), in one pass."""
    doc = F.col("doc")
    none = F.lit(None).cast("string")
    dim_parts, fact_parts = [], []
    for p in profiles_:
        k, r = J.dimension_key(doc, p.dim_key_path)
        dim_parts.append((p.profile, p.dim_topic, p.dim_start, k, r, none))
        k, r = J.fact_key(doc, p.fact_key_path, p.delimiter)
        fact_parts.append((p.profile, p.fact_topic, p.fact_start, k, r, none))
    reason = F.coalesce(F.col("reason"), F.lit("keyed")).alias("reason")
    d = _profile_rows(inventory, marks, dim_parts).select(
        "profile", F.lit("dimension").alias("side"), "topic", "partition", "offset", reason)
    f = _profile_rows(facts, marks, fact_parts).select(
        "profile", F.lit("fact").alias("side"), "topic", "partition", "offset", reason)
    return (d.unionByName(f).distinct()
            .groupBy("profile", "side", "reason").agg(F.count(F.lit(1)).alias("records")))
