"""Reference SQL, for DuckDB over the landed tables, of the reports that plain SQL can state."""

from __future__ import annotations

from importlib import resources

NAMES = ("offset_gaps", "late_records", "landed_repeats", "feed_freshness",
         "inventory_replay", "fact_tail")


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in NAMES}
