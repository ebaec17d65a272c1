"""Job profiles: which topics to join, where the keys live, what to write."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from tidemark.functions import json as J


@dataclass(frozen=True)
class Profile:
    """Arguments of one enrichment job.

    ``dim_start`` / ``fact_start``: ``earliest`` reads every record of a
    topic; ``latest`` reads from the tail mark of each partition (the position
    the job had when it first started), or the whole partition without a mark.
    """

    profile: str
    dim_topic: str
    fact_topic: str
    out_topic: str
    dim_key_path: str
    fact_key_path: str
    delimiter: str = "/"
    target_field: str = "enrichment"
    dim_start: str = "earliest"
    fact_start: str = "latest"

    def __post_init__(self):
        J.check_path(self.dim_key_path)
        J.check_path(self.fact_key_path)
        if not self.delimiter:
            raise ValueError("delimiter must not be empty")
        for start in (self.dim_start, self.fact_start):
            if start not in ("earliest", "latest"):
                raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")


INVENTORY_TOPIC = "inv.device.snapshot"
ALARM_TOPIC = "fm.alarm.events"
COUNTER_TOPIC = "pm.counter.events"

# The three deployed profiles.
ALARMS = Profile("alarms", INVENTORY_TOPIC, ALARM_TOPIC, "enriched.alarm.events",
                 "$.topology.HOSTNAME", "$.alarmedObjectId")
ALARMS_LOCAL = Profile("alarms_local", INVENTORY_TOPIC, ALARM_TOPIC, "enriched.alarm.local",
                       "$.topology.hostname", "$.alarmedObjectId")
METRICS = Profile("metrics", INVENTORY_TOPIC, COUNTER_TOPIC, "enriched.counter.events",
                  "$.topology.hostname", "$.additionalDn")


def profiles_from_table(table: DataFrame) -> list[Profile]:
    """Profiles listed in a profile table (a small configuration table, one row per job)."""
    names = [f.name for f in fields(Profile)]
    rows = table.select(*names).orderBy("profile").collect()
    return [Profile(**{n: r[n] for n in names}) for r in rows]
