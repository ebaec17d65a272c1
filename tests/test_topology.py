"""Concentrator roll-up on a made-up inventory with chains, a cycle and dangling links."""

import json

from tidemark.operators import topology


def _brute(parent):
    out = {}
    for n in parent:
        path, cur = [n], n
        while parent.get(cur) is not None and parent[cur] not in path:
            cur = parent[cur]
            path.append(cur)
        nxt = parent.get(cur)
        if nxt is None:
            root = cur
        else:
            cycle = path[path.index(nxt):]
            root = min(cycle, key=lambda s: s.encode("utf-8"))
        out[n] = (parent[n], root, path.index(root))
    return out


def test_rollup_and_components(spark):
    # Made-up devices: a chain A<-B<-C, a cycle X->Y->Z->X with a tail T->Z,
    # a self-reference S, an unknown parent U and a lower-case link to B.
    links = {"A": None, "B": "A", "C": "B", "X": "Y", "Y": "Z", "Z": "X", "T": "Z",
             "S": "S", "U": "NOPE", "L": "b"}
    rows = [(k, json.dumps({"topology": {"HOSTNAME": k, "CONCENTRADOR": v}})) for k, v in links.items()]
    rows.append(("N", json.dumps({"topology": {"CONCENTRADOR": 5}})))
    snap = spark.createDataFrame(rows, "key string, value string")
    got = {r.key: (r.parent, r.root, r.depth) for r in topology.rollup(snap).collect()}
    parent = {"A": None, "B": "A", "C": "B", "X": "Y", "Y": "Z", "Z": "X", "T": "Z",
              "S": None, "U": None, "L": "B", "N": None}
    assert got == _brute(parent)
    comps = {r.key: (r.component, r.size) for r in topology.components(topology.rollup(snap)).collect()}
    assert comps["C"] == ("A", 4) and comps["L"] == ("A", 4)
    assert comps["T"] == ("T", 4) and comps["X"] == ("T", 4)
    assert comps["S"] == ("S", 1) and comps["U"] == ("U", 1)


def test_upstream_devices(spark):
    # Made-up links: a chain of 20 devices, and a cycle X->Y->Z->X with a tail T->X.
    parent = {f"C{i:02}": f"C{i - 1:02}" if i else None for i in range(20)}
    parent |= {"X": "Y", "Y": "Z", "Z": "X", "T": "X", "ALONE": None}
    expected = set()
    for node in parent:
        at, steps, seen = parent[node], 1, {node}
        while at is not None and at not in seen:
            expected.add((node, at, steps))
            seen.add(at)
            at, steps = parent[at], steps + 1
    links = spark.createDataFrame(list(parent.items()), "key string, parent string")
    assert {tuple(r) for r in topology.upstream(links).collect()} == expected
    assert topology.upstream(links.where("parent IS NULL")).count() == 0


def test_rounds_do_not_pass_through_the_driver(spark):
    rows = [(k, json.dumps({"topology": {"CONCENTRADOR": v}})) for k, v in {"A": None, "B": "A"}.items()]
    rolled = topology.components(topology.rollup(spark.createDataFrame(rows, "key string, value string")))
    plan = rolled._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
