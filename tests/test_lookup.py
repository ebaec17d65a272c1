"""The lookup in a stopped job's checkpoint against a slow replay of what the job read."""

from tidemark.operators import keys
from tidemark.plans.queries import Tables
from tidemark.streaming import lookup


def test_lookup_equals_a_replay_of_the_landing_files(spark, odd):
    t, seen, expected = Tables(spark, odd), set(), {}
    for k in range(1, 5):
        rows = keys.usable(keys.keyed_dimensions(t.feed(f"inventory_landing_{k}"))).select(
            "key", "ts", "partition", "offset", "value").distinct().collect()
        new = sorted((r for r in rows if (r.partition, r.offset) not in seen), key=lambda r: (r.ts, r.partition, r.offset))
        seen |= {(r.partition, r.offset) for r in new}
        expected |= {r.key: (r.partition, r.offset, r.value.strip()) for r in new}
    got = lookup.job_lookup_state(spark, odd).collect()
    assert len(got) == len(expected) > 0
    assert {r.key: (r.partition, r.offset, r.value) for r in got} == expected
