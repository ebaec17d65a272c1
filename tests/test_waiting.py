"""The patient enrichment stream against a slow replay of its triggers."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import keys
from tidemark.plans import enrich
from tidemark.plans.queries import Tables
from tidemark.streaming import waiting

COLUMNS = ["topic", "partition", "offset", "ts", "key", "matched", "dim_partition", "dim_offset"]


def replay(spark, folder, wait):
    """{position: (trigger, inventory position)} of every alarm, trigger by trigger."""
    t = Tables(spark, folder)
    known, held, expected = {}, {}, {}
    for trigger in range(1, 6):
        if trigger > 1:
            dims = keys.usable(keys.keyed_dimensions(t.feed(f"inventory_landing_{trigger - 1}")))
            known |= {(r.partition, r.offset): r for r in dims.select("key", "ts", "partition", "offset").collect()}
        clock = None
        if trigger < 5:
            facts = enrich.fact_side(t.feed(f"alarm_landing_{trigger}"), t.profile("alarms"), t.marks, columns={})
            held |= {p: r for r in facts.collect() if (p := (r.topic, r.partition, r.offset)) not in expected}
            path = f"{folder}/alarm_landing_{trigger}.parquet"
            clock = spark.read.parquet(path).agg(F.max("landed_at")).first()[0]
        for position, fact in list(held.items()):
            if clock is None or clock - fact.ts >= wait:
                fitting = [(d.ts, p) for p, d in known.items() if d.key == fact.key and d.ts <= fact.ts]
                expected[position] = (trigger, max(fitting)[1] if fitting else (None, None))
                del held[position]
    return expected


def test_alarms_wait_and_are_matched_by_time(spark, odd):
    wait = dt.timedelta(days=1)
    rows = waiting.enrich_waiting_stream(spark, odd, wait).collect()
    expected = replay(spark, odd, wait)
    assert len(rows) == len(expected) > 0
    assert len({trigger for trigger, _ in expected.values()}) > 2
    assert {(r.topic, r.partition, r.offset): (r.trigger, (r.dim_partition, r.dim_offset)) for r in rows} == expected


def test_waiting_for_everything_gives_the_batch_result(spark, odd):
    got = waiting.enrich_waiting_stream(spark, odd, dt.timedelta(days=1000))
    t = Tables(spark, odd)
    names = [f"_landing_{k}" for k in range(1, 5)]
    inventory, alarms = (reduce(DataFrame.unionByName, [t.feed(side + n) for n in names]) for side in ("inventory", "alarm"))
    batch = enrich.enrich(inventory, alarms, t.profile("alarms"), t.marks)
    columns = [*COLUMNS, "value"]
    assert {r.trigger for r in got.select("trigger").distinct().collect()} == {5}
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, batch.select(columns).collect()))
