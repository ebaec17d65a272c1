"""The manifest against a plain Python tree on rows made up for the test."""

import hashlib
import uuid

from tidemark.llm.manifest import audit, write_manifest
from tidemark.session import run_folder

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, tree string, size int"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def _up(nodes):
    """All levels of one tree."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def _way(levels, index):
    steps = []
    for nodes in levels[:-1]:
        start = index - index % 16
        steps.append(("".join(nodes[start:index]), "".join(nodes[index + 1 : start + 16])))
        index //= 16
    return steps


def _expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _up([_leaf(r) for r in sorted(by_source[s], key=lambda r: (r[0] is not None, r[0], _leaf(r)))]) for s in sources}
    top = _up([trees[s][-1][0] for s in sources])
    found = []
    for n, s in enumerate(sources):
        for i, leaf in enumerate(trees[s][0]):
            steps = _way(trees[s], i) + _way(top, n)
            found.append((leaf, trees[s][-1][0], top[-1][0], _h(*(a + b for a, b in steps))))
    return sorted(found)


def _rows():
    counts = {"a": 5000, "b": 1, "B": 16, "é": 17, None: 300, "": 256, "c": 257}
    ids = iter(range(10**6))
    rows = [(next(ids), s, f"text {s} {k}", "x", 1) for s, n in counts.items() for k in range(n)]
    rows += [(next(ids), f"s{k}", None, None, None) for k in range(20)]
    return rows + [(None, "a", "no id", "x", 1), (next(ids), "b", "long " * 10**6, "x", 1), (next(ids), "b", "", "x", 1)]


def test_digests_and_proofs_equal_a_plain_tree(spark):
    rows = _rows()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(7)
    path = run_folder(spark, "manifest")
    write_manifest(documents, path, COLUMNS)
    result = audit(documents, path, COLUMNS).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in result) == _expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in result)


def test_changed_missing_and_repeated_rows(spark):
    rows = [(n, "a" if n % 3 else None, f"Text {n}", "x", 1) for n in range(600)]
    path = run_folder(spark, "manifest")
    write_manifest(spark.createDataFrame(rows + rows[5:6], SCHEMA), path, COLUMNS)
    now = [(*r[:2], r[2].lower(), *r[3:]) if r[0] % 7 == 0 else r for r in rows if r[0] != 44]
    result = audit(spark.createDataFrame(now, SCHEMA), path, COLUMNS).collect()
    assert len(result) == 601
    assert {r.doc_id for r in result if not r.verified} == {n for n in range(600) if n % 7 == 0} | {44}
    assert [r.folded_root for r in result if r.doc_id == 44] == [None]


def test_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    path = f"{run_folder(spark, 'manifest')}-{uuid.uuid4().hex}"
    write_manifest(empty, path, COLUMNS)
    assert audit(empty, path, COLUMNS).isEmpty()
