"""Work groups of even size: their bounds, and the same rows as a plain backfill."""

from collections import Counter, defaultdict

from tidemark import session
from tidemark.plans import balanced, enrich
from tidemark.plans.queries import Tables


def check_groups(rows, groups):
    """``rows`` holds (key, work group) of every fact of one feed."""
    sizes, hosts, places = Counter(g for _, g in rows), Counter(k for k, _ in rows), defaultdict(set)
    for key, group in rows:
        places[key].add(group)
    assert min(sizes) >= 0 and max(sizes) < groups
    assert max(sizes.values()) <= -(-2 * len(rows) // groups)
    assert all(len(places[key]) == 1 for key, n in hosts.items() if n * groups <= len(rows))
    return places


def test_a_host_with_a_third_of_all_facts_is_spread(spark):
    keys = ["BUSY"] * 4000 + [""] * 300 + [f"H{n % 1500}" for n in range(7700)]
    facts = spark.createDataFrame([("t", n % 3, n, key) for n, key in enumerate(keys)],
                                  "topic string, partition int, offset long, key string")
    busy, places = balanced.work_groups(facts, 32)
    assert [r.key for r in busy.collect()] == ["BUSY"]
    group = {(r.key, r.piece): r.work_group for r in places.collect()}
    piece = facts.select("key", balanced._piece(32).alias("piece")).collect()
    found = check_groups([(r.key, group[r.key, r.piece if r.key == "BUSY" else -1]) for r in piece], 32)
    assert len(found["BUSY"]) >= 16


def test_groups_change_no_row_of_the_backfill(spark, odd):
    t = Tables(spark, odd)
    got = balanced.write_balanced(spark, odd, session.run_folder(spark, "test"), 8).collect()
    expected = []
    for name, facts in (("alarms", t.alarms), ("metrics", t.counters)):
        rows = enrich.enrich(t.inventory, facts, t.profile(name), from_marks=False).collect()
        expected += rows
        check_groups([(r.key, r.work_group) for r in got if r.topic == rows[0].topic], 8)
    assert sorted(str(tuple(r)[:-1]) for r in got) == sorted(str(tuple(r)) for r in expected)


def test_no_facts_give_no_groups(spark):
    facts = spark.createDataFrame([], "topic string, partition int, offset long, key string")
    busy, places = balanced.work_groups(facts, 4)
    assert busy.count() == places.count() == 0
