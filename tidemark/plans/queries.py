"""Ready-made jobs over a folder of landed feed tables.

Every function takes ``(spark, folder)``, where ``folder`` holds
``inventory_feed``, ``alarm_feed``, ``metric_feed``, ``tail_marks`` and
``feed_profiles`` as Parquet, and returns a DataFrame over the whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.functions import json as J
from tidemark.operators import analytics, faults, feed_health, incidents, inventory, keys, topology
from tidemark.plans import enrich, profiles
from tidemark.sources import feeds
from tidemark.streaming import tables

AS_OF_DEFAULT = "2026-03-03T00:00:00Z"


class Tables:
    """The landed tables of one folder, read with their fixed schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        session.prepare(spark)
        self.spark = spark
        self.folder = folder

    def feed(self, name: str) -> DataFrame:
        return feeds.read_feed(self.spark, feeds.table_path(self.folder, name))

    @property
    def inventory(self) -> DataFrame:
        return self.feed("inventory_feed")

    @property
    def alarms(self) -> DataFrame:
        return self.feed("alarm_feed")

    @property
    def counters(self) -> DataFrame:
        return self.feed("metric_feed")

    @property
    def marks(self) -> DataFrame:
        return feeds.read_marks(self.spark, feeds.table_path(self.folder, "tail_marks"))

    @property
    def profile_table(self) -> DataFrame:
        return feeds.read_profiles(self.spark, feeds.table_path(self.folder, "feed_profiles"))

    def profiles(self) -> list[profiles.Profile]:
        return profiles.profiles_from_table(self.profile_table)

    def profile(self, name: str) -> profiles.Profile:
        for p in self.profiles():
            if p.profile == name:
                return p
        raise KeyError(f"no profile {name!r} in the profile table")

    def feeds(self) -> DataFrame:
        return self.inventory.unionByName(self.alarms).unionByName(self.counters)


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


# ---------------------------------------------------------------- enrichment jobs

def _job(spark, folder, name: str, fact_table: str, **kw) -> DataFrame:
    t = Tables(spark, folder)
    p = t.profile(name)
    return enrich.enrich(t.inventory, t.feed(fact_table), p, t.marks, **kw)


def _written(rows: DataFrame, name: str) -> DataFrame:
    """Write a query's rows to a table of their own and read them back."""
    return tables.replace(rows, session.run_folder(rows.sparkSession, name))


def _written_job(spark, folder, name: str, fact_table: str, from_marks: bool = True) -> DataFrame:
    """Run a job into new tables, its rejected records beside its output, and read that back."""
    t = Tables(spark, folder)
    p = t.profile(name)
    run = session.run_folder(spark, f"job-{name}")
    sides = (t.inventory, t.feed(fact_table))
    tables.replace(enrich.rejects(*sides, p, t.marks, from_marks=from_marks), f"{run}/rejects")
    return tables.replace(enrich.enrich(*sides, p, t.marks, from_marks=from_marks), f"{run}/out")


def job_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """New alarms (from the tail marks) enriched with the inventory current at their ts."""
    return _written_job(spark, folder, "alarms", "alarm_feed")


def job_alarms_local(spark: SparkSession, folder: str) -> DataFrame:
    """The alarm job under the local profile (host name read at ``$.topology.hostname``)."""
    return _written_job(spark, folder, "alarms_local", "alarm_feed")


def job_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """New counters enriched with the inventory current at their ts."""
    return _written_job(spark, folder, "metrics", "metric_feed")


def job_alarms_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The alarm job failing on keys that cannot be handled (null, non-string, no delimiter)."""
    return _job(spark, folder, "alarms", "alarm_feed", strict=True)


def backfill_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """The alarm enrichment over the whole alarm history."""
    return _written_job(spark, folder, "alarms", "alarm_feed", from_marks=False)


def backfill_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The counter enrichment over the whole counter history."""
    return _written_job(spark, folder, "metrics", "metric_feed", from_marks=False)


def write_profiles(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Run every profile, each with its own topics, paths and target field.

    ``root/out`` keeps the output in one folder per output topic and profile, ``root/rejects``
    the rejected records of each profile. A rerun on ``root`` replaces the current version.
    """
    t = Tables(spark, folder)
    facts, listed = t.alarms.unionByName(t.counters), t.profiles()
    rejects = _union([enrich.rejects(t.inventory, facts, p, t.marks).withColumn("profile", F.lit(p.profile))
                      for p in listed])
    tables.replace(rejects, f"{root}/rejects", ["profile"])
    out_topics = F.create_map(*[F.lit(text) for p in listed for text in (p.profile, p.out_topic)])
    rows = enrich.enrich_all(t.inventory, facts, listed, t.marks)
    return tables.replace(rows.withColumn("out_topic", out_topics[F.col("profile")]), f"{root}/out",
                          ["out_topic", "profile"]).select(*rows.columns)


def job_from_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment job for every profile of the profile table."""
    return write_profiles(spark, folder, session.run_folder(spark, "profiles"))


def default_on_miss(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms of the alarm job that found no inventory record and carry the default document."""
    return job_alarms(spark, folder).where(~F.col("matched"))


def reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every record the alarm job reads but cannot key, with side and reason."""
    t = Tables(spark, folder)
    return _written(enrich.rejects(t.inventory, t.alarms, t.profile("alarms"), t.marks), "quarantine")


def reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed and rejected records per profile, side and reason."""
    t = Tables(spark, folder)
    return enrich.reason_counts_all(t.inventory, t.alarms.unionByName(t.counters),
                                    t.profiles(), t.marks)


def enrichment_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed facts of the alarm job that already carried a top-level target field."""
    t = Tables(spark, folder)
    p = t.profile("alarms")
    old = J.extract(F.col("doc"), "$." + p.target_field)
    e = enrich.enrich_columns(t.inventory, t.alarms, p, t.marks, from_marks=True,
                              fact_columns={"old_kind": J.json_kind(old)})
    return e.where(F.col("old_kind").isNotNull()).select(
        "topic", "partition", "offset", "old_kind", "matched")


def enrich_final_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyed alarm enriched with its host's current record, whenever that arrived."""
    t = Tables(spark, folder)
    p = t.profile("alarms")
    facts = enrich.fact_side(t.alarms, p, t.marks, from_marks=False)
    snap = inventory.latest_by_key(
        enrich.dimension_side(t.inventory, p, t.marks), ["partition", "offset", "dim_json"])
    j = facts.join(snap.withColumnRenamed("partition", "dim_partition")
                   .withColumnRenamed("offset", "dim_offset"), "key", "left")
    j = j.withColumn("matched", F.col("dim_partition").isNotNull())
    out = enrich.asof.attach(j, p.target_field)
    return out.select("topic", "partition", "offset", "key", "matched",
                      "dim_partition", "dim_offset", "value")


# ---------------------------------------------------------------- keys and documents

def decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed payload of the three feeds: JSON object or malformed, and its field count."""
    return feed_health.decode_report(Tables(spark, folder).feeds())


def extract_path(spark: SparkSession, folder: str, path: str = keys.DIM_PATH) -> DataFrame:
    """The JSON kind and string text at ``path`` of every inventory record."""
    return feed_health.path_report(Tables(spark, folder).inventory, path)


def dimension_keys(spark: SparkSession, folder: str, path: str = keys.DIM_PATH) -> DataFrame:
    """Lookup key or reject reason of every inventory record."""
    return feed_health.key_report(Tables(spark, folder).inventory, "dimension", path)


def fact_keys(spark: SparkSession, folder: str, path: str = keys.ALARM_PATH) -> DataFrame:
    """Lookup key or reject reason of every alarm record."""
    return feed_health.key_report(Tables(spark, folder).alarms, "fact", path)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Compact JSON text of every alarm document."""
    return feed_health.encode_report(Tables(spark, folder).alarms)


def duplicate_field_names(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads repeating a field name inside one object."""
    return feed_health.duplicate_names(Tables(spark, folder).feeds())


def document_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Field paths per feed topic with their JSON kinds."""
    return feed_health.field_profile(Tables(spark, folder).feeds())


def metric_value_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Counters whose value is absent, null or not a number."""
    return _written(feed_health.value_problems(Tables(spark, folder).counters), "counter-quarantine")


def repeated_fact_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Alarm ids occurring in more than one distinct record."""
    return feed_health.repeated_ids(Tables(spark, folder).alarms)


# ---------------------------------------------------------------- feeds

def inventory_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The whole inventory feed, each landed record once."""
    return feeds.replay(Tables(spark, folder).inventory)


def fact_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Alarm and counter records from each partition's tail mark on, each once."""
    t = Tables(spark, folder)
    return feeds.tail(t.alarms.unionByName(t.counters), t.marks)


def landed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Records the landing delivered more than once."""
    return feed_health.landed_repeats(Tables(spark, folder).feeds())


def feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Schema and copy checks of the three landed feed tables."""
    t = Tables(spark, folder)
    return _union([feed_health.validation(t.feed(n), n)
                   for n in ("inventory_feed", "alarm_feed", "metric_feed")])


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset ranges inside each feed partition."""
    return feed_health.offset_gaps(Tables(spark, folder).feeds())


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records older than one already seen at a lower offset of their partition."""
    return feed_health.late_records(Tables(spark, folder).feeds())


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: offset and time range and progress past the tail mark."""
    t = Tables(spark, folder)
    return feed_health.freshness(t.feeds(), t.marks)


def _all_keyed_positions(t: Tables) -> DataFrame:
    return _union([
        feed_health.keyed_positions(t.inventory, "dimension", keys.DIM_PATH),
        feed_health.keyed_positions(t.alarms, "fact", keys.ALARM_PATH),
        feed_health.keyed_positions(t.counters, "fact", keys.COUNTER_PATH)])


def _fact_positions(t: Tables) -> DataFrame:
    return _union([
        feed_health.keyed_positions(t.alarms, "fact", keys.ALARM_PATH),
        feed_health.keyed_positions(t.counters, "fact", keys.COUNTER_PATH)])


def partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed partition: records, keys and the share of the biggest key."""
    return feed_health.partition_skew(_all_keyed_positions(Tables(spark, folder)))


def hot_keys(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` hosts with most facts per fact topic."""
    return feed_health.hot_keys(_fact_positions(Tables(spark, folder)), k)


# ---------------------------------------------------------------- inventory

def inventory_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The last keyed inventory record per host key."""
    return _written(inventory.snapshot(Tables(spark, folder).inventory), "inventory")


def inventory_as_of(spark: SparkSession, folder: str, at: str = AS_OF_DEFAULT) -> DataFrame:
    """Inventory as it stood at ``at`` (UTC)."""
    return inventory.as_of(Tables(spark, folder).inventory, at)


def inventory_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Validity history of the inventory records of every host key."""
    return _written(inventory.versions(Tables(spark, folder).inventory), "inventory-versions")


def inventory_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Versions, devices and spellings per host key."""
    return inventory.churn(Tables(spark, folder).inventory)


def device_replacements(spark: SparkSession, folder: str) -> DataFrame:
    """Host keys whose record switched to another device id."""
    return inventory.replacements(Tables(spark, folder).inventory)


def inventory_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level fields changed by each inventory update."""
    return inventory.field_changes(Tables(spark, folder).inventory)


def key_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Host keys arriving under several raw spellings."""
    t = Tables(spark, folder)
    # Only distinct (key, spelling) pairs matter, so landed copies need no removal.
    return inventory.case_variants(t.inventory, t.alarms)


def tombstone_report(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory tombstones per message key and whether the key came back."""
    return inventory.tombstones(Tables(spark, folder).inventory)


def skeleton_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """How far current inventory documents depart from the default document's shape."""
    return inventory.conformance(inventory_snapshot(spark, folder))


def inventory_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Current devices per state and region."""
    return inventory.by_location(inventory_snapshot(spark, folder))


def orphan_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Current inventory hosts that no alarm or counter ever named."""
    t = Tables(spark, folder)
    fk = _fact_positions(t).where(F.col("key").isNotNull())
    return inventory.orphans(inventory.snapshot(t.inventory), fk)


def concentrator_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Parent, top aggregation device and depth of every current device."""
    return topology.rollup(inventory_snapshot(spark, folder))


def topology_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of current devices linked by concentrator relations."""
    return topology.components(concentrator_rollup(spark, folder))


# ---------------------------------------------------------------- enriched reports

def _string(path: str):
    return J.string_at(F.col("doc"), path)


def _alarm_attrs(spark, folder, dim_columns: dict, fact_columns: dict | None = None,
                 from_marks: bool = False) -> DataFrame:
    t = Tables(spark, folder)
    return enrich.enrich_columns(t.inventory, t.alarms, t.profile("alarms"), t.marks,
                                 from_marks=from_marks, dim_columns=dim_columns,
                                 fact_columns=({"severity": analytics.severity()}
                                               if fact_columns is None else fact_columns))


def _counter_attrs(spark, folder, dim_columns: dict, fact_columns: dict | None = None,
                   **kw) -> DataFrame:
    t = Tables(spark, folder)
    return enrich.enrich_columns(t.inventory, t.counters, t.profile("metrics"), t.marks,
                                 dim_columns=dim_columns,
                                 fact_columns={} if fact_columns is None else fact_columns, **kw)


def _counter_values():
    return {"measurement": _string("$.measurementType"),
            "num": J.number_at(F.col("doc"), "$.value")}


def match_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Matched and missed facts per feed and hour over the whole history."""
    both = _alarm_attrs(spark, folder, {}, {}).unionByName(_counter_attrs(spark, folder, {}))
    return analytics.match_rate(both)


def unmatched_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts whose alarms got the default, and whether inventory turned up later."""
    t = Tables(spark, folder)
    p = t.profile("alarms")
    e = _alarm_attrs(spark, folder, {}, {})
    return analytics.unmatched_hosts(e, enrich.dimension_side(t.inventory, p, columns={}))


def late_dimension_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms that missed because their host's first inventory record came later."""
    t = Tables(spark, folder)
    p = t.profile("alarms")
    e = _alarm_attrs(spark, folder, {}, {})
    return analytics.late_dimension_misses(e, enrich.dimension_side(t.inventory, p, columns={}))


def enrichment_age_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Age of the attached inventory record per feed and day."""
    both = _alarm_attrs(spark, folder, {}, {}).unionByName(_counter_attrs(spark, folder, {}))
    return analytics.enrichment_age(both)


def alarms_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms per operating region of the enriched device and severity."""
    e = _alarm_attrs(spark, folder, {"regional": _string("$.location.REGIONAL")})
    return analytics.by_region(e)


def alarms_by_vendor_model(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms per vendor and model of the enriched device."""
    e = _alarm_attrs(spark, folder, {"vendor": _string("$.general.VENDOR"),
                                     "model": _string("$.topology.MODELO")})
    return analytics.by_vendor_model(e)


def critical_site_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Critical and major alarms on devices at critical sites."""
    e = _alarm_attrs(spark, folder, {"site_critico": _string("$.general.SITE_CRITICO"),
                                     "site": _string("$.location.SITE")})
    return analytics.critical_sites(e)


def metric_hourly_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counter statistics per region and measurement."""
    e = _counter_attrs(spark, folder, {"regional": _string("$.location.REGIONAL")},
                       _counter_values())
    return analytics.metric_hourly(e)


def alarm_impact_by_root(spark: SparkSession, folder: str) -> DataFrame:
    """Matched alarms rolled up to the top aggregation device above their host."""
    e = _alarm_attrs(spark, folder, {})
    return analytics.impact_by_root(e, concentrator_rollup(spark, folder))


def _keyed_alarms(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    k = keys.usable(keys.keyed_facts(t.alarms, keys.ALARM_PATH))
    return k.select("topic", "partition", "offset", "ts", "key",
                    analytics.severity().alias("severity")).distinct()


def _keyed_counters(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    k = keys.usable(keys.keyed_facts(t.counters, keys.COUNTER_PATH))
    return k.select("topic", "partition", "offset", "ts", "key",
                    *[c.alias(n) for n, c in _counter_values().items()]).distinct()


def alarm_counts_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms and hosts per five-minute window and severity."""
    return analytics.window_counts(_keyed_alarms(spark, folder))


def alarm_bursts(spark: SparkSession, folder: str, gap_seconds: int = 600) -> DataFrame:
    """Bursts of each host's alarms separated by quiet gaps."""
    return analytics.bursts(_keyed_alarms(spark, folder), gap_seconds)


def alarm_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Outages of each alarmed object and cause, closed and still open."""
    return faults.outages(keys.usable(keys.keyed_facts(Tables(spark, folder).alarms)))


def alarm_counter_context(spark: SparkSession, folder: str, lookback_seconds: int = 900) -> DataFrame:
    """Counters of the alarmed host in the minutes before each alarm, per measurement."""
    t = Tables(spark, folder)
    alarms = keys.usable(keys.keyed_facts(t.alarms))
    counters = keys.usable(keys.keyed_facts(t.counters, keys.COUNTER_PATH))
    return faults.counter_context(alarms, counters, lookback_seconds)


def alarm_root_causes(spark: SparkSession, folder: str, window_seconds: int = 600) -> DataFrame:
    """Alarms that follow a critical alarm on a device upstream of their host."""
    alarms = keys.usable(keys.keyed_facts(Tables(spark, folder).alarms))
    above = topology.upstream(topology.parents(inventory_snapshot(spark, folder)))
    return faults.root_causes(alarms, above, window_seconds)


def alarm_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of alarms that their source systems reported as correlated, one row per incident."""
    return incidents.incidents(Tables(spark, folder).alarms)


def metric_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute counter statistics per host and measurement."""
    return analytics.metric_windows(_keyed_counters(spark, folder))


def alarms_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Alarm load per current inventory device, with vendor, model and region."""
    return analytics.device_alarm_load(inventory_snapshot(spark, folder),
                                       _keyed_alarms(spark, folder))


def _keyed_facts_both(spark, folder) -> DataFrame:
    return _fact_positions(Tables(spark, folder)).where(F.col("key").isNotNull())


def approx_distinct_hosts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct hosts per fact feed and hour."""
    return analytics.approx_hosts(_keyed_facts_both(spark, folder))


def metric_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of counter values per host and measurement."""
    return analytics.approx_quantiles(_keyed_counters(spark, folder))


def heavy_hitter_keys(spark: SparkSession, folder: str, phi: float = 0.01) -> DataFrame:
    """Hosts holding at least ``phi`` of a fact feed's records."""
    return analytics.heavy_hitters(_keyed_facts_both(spark, folder), phi)


def enrichment_coverage_sample(spark: SparkSession, folder: str,
                               fraction: float = 0.01) -> DataFrame:
    """Share of counters matching inventory, estimated from a repeatable sample."""
    e = _counter_attrs(spark, folder, {}, {}, sample=analytics.sample_predicate(fraction))
    return analytics.coverage(e)


def metric_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score new counters against a baseline learnt from the counter backlog.

    The backlog (records below each partition's tail mark) trains a per host
    and measurement baseline; records from the mark on are scored. Scored
    rows carry the enrichment match and the device's region.
    """
    t = Tables(spark, folder)
    recent = enrich.enrich_columns(
        t.inventory, t.counters, t.profile("metrics"), t.marks, from_marks=True,
        dim_columns={"regional": _string("$.location.REGIONAL")},
        fact_columns=_counter_values())
    m = t.marks.select("topic", "partition", "start_offset")
    history = (_keyed_counters(spark, folder).join(F.broadcast(m), ["topic", "partition"])
               .where(F.col("offset") < F.col("start_offset")))
    return analytics.anomaly_scores(history, recent, keep=("matched", "regional"))
