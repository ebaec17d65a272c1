"""The dimension side: current records, validity history and data-quality reports.

All aggregations here group by host key. They are written as aggregates with
partial (map-side) combination wherever the result allows it, so a key with
many versions is pre-aggregated before the shuffle. Orderings within a key (versions,
previous and next records) are windowed per (key, time block) with block summaries
carried across, so no key is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.operators import keys, ordering
from tidemark.sources import feeds

SECTIONS = list(J.SKELETON_SECTIONS)
_ORDER = ["ts", "partition", "offset"]


def keyed_inventory(feed: DataFrame, path: str = keys.DIM_PATH, distinct: bool = True) -> DataFrame:
    """Keyed inventory records with ``doc``, ``key`` (reason null); each record once."""
    rows = feeds.distinct_records(feed) if distinct else feed
    return keys.usable(keys.keyed_dimensions(rows, path))


def latest_by_key(keyed: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Last record per key by (ts, partition, offset); whole records, no merging.

    Landed copies are identical, so they need no removal here: the maximum is
    the same. The aggregate combines map-side before the shuffle.
    """
    cols = cols or ["partition", "offset", "ts", "value"]
    rec = F.struct(*[F.col(c) for c in cols])
    return (keyed.groupBy("key")
            .agg(F.max_by(rec, F.struct(*_ORDER)).alias("r"))
            .select("key", *[F.col("r")[c].alias(c) for c in cols]))


def snapshot(feed: DataFrame, path: str = keys.DIM_PATH) -> DataFrame:
    """Current inventory: ``key, partition, offset, ts, value`` (raw payload)."""
    return latest_by_key(keyed_inventory(feed, path, distinct=False))


def as_of(feed: DataFrame, at, path: str = keys.DIM_PATH) -> DataFrame:
    """Inventory as it stood at ``at``: the last keyed record per key with ts <= at."""
    keyed = keyed_inventory(feed, path, distinct=False).where(F.col("ts") <= F.lit(at).cast("timestamp"))
    return latest_by_key(keyed)


def versions(feed: DataFrame, path: str = keys.DIM_PATH) -> DataFrame:
    """Validity history: one row per keyed record with version, valid_from, valid_to, is_current."""
    k = keyed_inventory(feed, path, distinct=False).select(
        "key", "partition", "offset", "ts").distinct()
    return _validity(k)


def _validity(k: DataFrame) -> DataFrame:
    """Version number and validity interval of (key, partition, offset, ts) rows."""
    v = ordering.with_neighbour(ordering.with_position(k), ["ts"], "next_", "next")
    return v.select("key", "partition", "offset", "version", F.col("ts").alias("valid_from"),
                    F.col("next_ts").alias("valid_to"), (~F.col("next_exists")).alias("is_current"))


def extend_versions(current: DataFrame, new_records: DataFrame,
                    path: str = keys.DIM_PATH) -> DataFrame:
    """A versions table after new inventory records arrive, recomputing only touched keys.

    ``current`` has the columns of :func:`versions`. Versions of keys with no
    new record are kept as they are; for the others the old versions (whose
    ``valid_from`` is their ts) and the new keyed records are ordered again.
    Merge the result into the kept table by (partition, offset).
    """
    fresh = keyed_inventory(new_records, path).select("key", "partition", "offset", "ts")
    touched = fresh.select("key").distinct()
    old = (current.join(touched, "key")
           .select("key", "partition", "offset", F.col("valid_from").alias("ts")))
    rows = old.unionByName(fresh).dropDuplicates(["partition", "offset"])
    redone = _validity(rows)
    return current.join(touched, "key", "left_anti").unionByName(redone)


def churn(feed: DataFrame, path: str = keys.DIM_PATH) -> DataFrame:
    """Per key: versions, distinct device ids, first/last ts and raw spellings."""
    k = keyed_inventory(feed, path, distinct=False)
    k = k.select("key", "topic", "partition", "offset", "ts",
                 J.integer_at(F.col("doc"), "$.device.id").alias("device_id"),
                 J.string_at(F.col("doc"), path).alias("spelling"))
    return k.groupBy("key").agg(
        F.count_distinct("topic", "partition", "offset").alias("versions"),
        F.count_distinct("device_id").alias("device_ids"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("spelling").alias("spellings"),
    )


def replacements(feed: DataFrame, path: str = keys.DIM_PATH) -> DataFrame:
    """Consecutive versions of a key whose integer ``device.id`` differs (null differs from any id)."""
    k = keyed_inventory(feed, path, distinct=False).select(
        "key", "partition", "offset", "ts",
        J.integer_at(F.col("doc"), "$.device.id").alias("new_id")).distinct()
    pairs = ordering.with_neighbour(k, ["new_id"], "prev_", "prev")
    pairs = pairs.withColumnRenamed("prev_new_id", "old_id")
    return (pairs.where(F.col("prev_exists") & ~F.col("old_id").eqNullSafe(F.col("new_id")))
            .select("key", "partition", "offset", "ts", "old_id", "new_id"))


def field_changes(feed: DataFrame, path: str = keys.DIM_PATH) -> DataFrame:
    """For every version after a key's first: the top-level fields that changed, sorted."""
    k = keyed_inventory(feed, path).select("key", "partition", "offset", "ts", "value")
    pairs = ordering.with_neighbour(k, ["value"], "prev_", "prev").where("prev_exists")
    cur = J.exact(F.col("value")).try_cast("map<string,variant>")
    prev = J.exact(F.col("prev_value")).try_cast("map<string,variant>")
    pairs = pairs.select("key", "partition", "offset", "ts", cur.alias("cur"), prev.alias("prev"))
    names = F.array_distinct(F.concat(F.map_keys("cur"), F.map_keys("prev")))

    def differs(name: Column) -> Column:
        a = J.exact_text(F.element_at(F.col("cur"), name))
        b = J.exact_text(F.element_at(F.col("prev"), name))
        in_a = F.array_contains(F.map_keys("cur"), name)
        in_b = F.array_contains(F.map_keys("prev"), name)
        same = F.when(a.eqNullSafe(b), True).otherwise(J.plain_numbers(a).eqNullSafe(J.plain_numbers(b)))
        return (in_a != in_b) | ~same

    changed = F.array_sort(F.filter(names, differs))
    return pairs.select("key", "partition", "offset", "ts", changed.alias("changed"))


def case_variants(inventory: DataFrame, alarms: DataFrame, dim_path: str = keys.DIM_PATH,
                  fact_path: str = keys.ALARM_PATH, delimiter: str = "/") -> DataFrame:
    """Keys that arrive under two or more raw spellings across both feeds."""
    d = keys.usable(keys.keyed_dimensions(inventory, dim_path)).select(
        "key", J.string_at(F.col("doc"), dim_path).alias("spelling"))
    f = keys.usable(keys.keyed_facts(alarms, fact_path, delimiter)).select(
        "key", J.raw_fact_spelling(F.col("doc"), fact_path, delimiter).alias("spelling"))
    pairs = d.unionByName(f).distinct()
    return (pairs.groupBy("key")
            .agg(F.count(F.lit(1)).cast("int").alias("spellings"),
                 F.array_sort(F.collect_list("spelling")).alias("variants"))
            .where(F.col("spellings") >= 2))


def tombstones(feed: DataFrame) -> DataFrame:
    """Null payloads per message key, and whether the key carried data after the last one."""
    rec = feed.select(*_ORDER, "msg_key", F.col("value").isNull().alias("tomb")).distinct()
    pos = F.struct(*_ORDER)
    is_tomb = F.col("tomb")
    agg = rec.groupBy("msg_key").agg(
        F.count(F.when(is_tomb, 1)).alias("tombstones"),
        F.max(F.when(is_tomb, pos)).alias("last_tomb"),
        F.max(F.when(~is_tomb, pos)).alias("last_data"),
    ).where(F.col("tombstones") > 0)
    revived = F.col("msg_key").isNotNull() & F.coalesce(
        F.col("last_data") > F.col("last_tomb"), F.lit(False))
    return agg.select("msg_key", "tombstones", F.col("last_tomb.ts").alias("last_ts"),
                      revived.alias("revived"))


def conformance(snap: DataFrame) -> DataFrame:
    """How far each current document departs from the default document's shape."""
    d = J.with_doc(snap.select("key", "value"))
    missing_leaves = sum(
        (J.extract(F.col("doc"), f"$.{leaf}").isNull()).cast("int") for leaf in J.SKELETON_LEAVES)
    missing_sections = sum(
        (J.extract(F.col("doc"), f"$.{s}").isNull()).cast("int") for s in SECTIONS)
    top = F.map_keys(F.col("doc").try_cast("map<string,variant>"))
    extra = F.size(F.filter(top, lambda n: ~n.isin(*SECTIONS)))
    return d.select("key", missing_leaves.cast("int").alias("missing_leaves"),
                    missing_sections.cast("int").alias("missing_sections"),
                    extra.cast("int").alias("extra_fields"))


def by_location(snap: DataFrame) -> DataFrame:
    """Current devices per state and region, with critical-site and inactive counts."""
    d = J.with_doc(snap.select("key", "value"))
    return (d.select(J.string_at(F.col("doc"), "$.location.SIGLA_UF").alias("uf"),
                     J.string_at(F.col("doc"), "$.location.REGIONAL").alias("regional"),
                     (J.string_at(F.col("doc"), "$.general.SITE_CRITICO") == "S").alias("crit"),
                     (J.string_at(F.col("doc"), "$.general.STATUS") == "INATIVO").alias("inact"))
            .groupBy("uf", "regional")
            .agg(F.count(F.lit(1)).alias("devices"),
                 F.count(F.when(F.col("crit"), 1)).alias("critical"),
                 F.count(F.when(F.col("inact"), 1)).alias("inactive")))


def orphans(snap: DataFrame, fact_keys: DataFrame) -> DataFrame:
    """Snapshot keys that no fact ever named."""
    used = fact_keys.select("key").distinct()
    return snap.join(used, "key", "left_anti").select("key", "partition", "offset", "ts")
