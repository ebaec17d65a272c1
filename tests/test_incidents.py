"""Incidents and profile switches against slow versions over small tables."""

import json
from collections import defaultdict

from tidemark.operators import incidents, keys
from tidemark.plans import enrich, switching
from tidemark.plans.queries import Tables


def test_linked_alarms_form_one_incident(spark, odd):
    feed = Tables(spark, odd).alarms
    # Made-up alarms: a chain over a later alarm, a retry, and elements that link nothing.
    made = ['{"id":1,"alarmedObjectId":"a/1","correlatedAlarms":[2,"9",9.5,77777777777]}', '{"id":2,"alarmedObjectId":5}',
            '{"id":3,"correlatedAlarms":[2],"alarmedObjectId":"/x","perceivedSeverity":"CRITICAL"}', '{"id":3}',
            '{"id":9,"correlatedAlarms":9,"alarmedObjectId":"A/2"}', '{"id":"1"}', "[1]", '{"id":10,"correlatedAlarms":[10,null]}']
    extra = spark.createDataFrame([("made.up", 0, n, None, None, v) for n, v in enumerate(made)], feed.schema)
    got = {r.incident: tuple(r)[1:5] for r in incidents.incidents(extra).collect()}
    assert got == {1: (3, 4, 2, 1), 9: (1, 1, 1, 0), 10: (1, 1, 0, 0)}

    root, records = {}, defaultdict(list)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    found = keys.keyed_facts(feed).where("doc IS NOT NULL").collect()
    for r in {(r.topic, r.partition, r.offset): r for r in found}.values():
        doc = json.loads(r.value)
        if type(doc.get("id")) is int:
            root[doc["id"]] = doc["id"]
            records[doc["id"]].append((r, doc))
    for number, rows in records.items():
        for _, doc in rows:
            listed = doc.get("correlatedAlarms")
            for other in listed if isinstance(listed, list) else []:
                if type(other) is int and other in root:
                    low, high = sorted((find(number), find(other)))
                    root[high] = low
    expected = defaultdict(list)
    for number, rows in records.items():
        expected[find(number)] += rows
    rows = {r.incident: tuple(r)[1:] for r in incidents.incidents(feed).collect()}
    assert rows == {
        name: (len({d["id"] for _, d in m}), len(m), len({r.key for r, _ in m if r.reason is None}),
               sum(d.get("perceivedSeverity") == "CRITICAL" for _, d in m), min(r.ts for r, _ in m), max(r.ts for r, _ in m))
        for name, m in expected.items()}


def test_a_profile_switch_lists_every_changed_record(spark, odd):
    t = Tables(spark, odd)

    def records(name):
        rows = enrich.enrich(t.inventory, t.alarms, t.profile(name), from_marks=False).where("matched").collect()
        return {(r.topic, r.partition, r.offset): (r.dim_partition, r.dim_offset) for r in rows}

    old, new, none = records("alarms"), records("alarms_local"), (None, None)
    kinds = {(True, False): "lost", (False, True): "gained", (True, True): "replaced"}
    expected = {p: (kinds[p in old, p in new], *old.get(p, none), *new.get(p, none))
                for p in old.keys() | new.keys() if old.get(p) != new.get(p)}
    got = switching.profile_switch_impact(spark, odd).collect()
    assert len(got) == len(expected) > 0
    assert {tuple(r)[:3]: tuple(r)[4:] for r in got} == expected
    assert switching.profile_switch_impact(spark, odd, "alarms", "alarms").count() == 0
