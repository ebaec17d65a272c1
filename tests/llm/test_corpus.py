"""Mixing, packing, decontamination, credentials, vectors and pages on small made-up rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import contamination, credentials, html_blocks, main_text, mixing, near_duplicates, neighbours, packing


def test_mix_meets_every_target(documents):
    rng = random.Random(4)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(300)]
    texts = [rng.choice([None, "", " "]) if n % 20 == 0 else " x" * rng.randint(1, 50) for n in range(300)]
    rows = mixing.mix(documents(texts, source=sources), (3, 1, 2), 1.5).collect()
    assert all(r["size"] == len((texts[r.doc_id] or "").split()) and r.taken <= 2 * r["size"] for r in rows)
    size, taken, target = {}, {}, {}
    for r in rows:
        size[r.source] = size.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * size[s] for s in size)
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6


def test_null_and_repeated_ids_keep_their_documents(spark, tmp_path):
    rng = random.Random(3)
    text = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(30))
    item, named = text(), text()
    texts = [(None, text()), (None, text()), (5, text()), (5, text()), (7, named), (None, named), (5, item)]
    documents = spark.createDataFrame([(*row, "a") for row in texts], "doc_id long, text string, source string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(5, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = lambda found: sorted((r.doc_id or 0, r.text) for r in found.collect())
    expected = sorted((n or 0, t) for n, t in texts[:5])
    clean = contamination.drop_contaminated(spark, near_duplicates.drop_near_duplicates(spark, documents, str(tmp_path)), str(tmp_path))
    assert rows(clean) == expected
    mix = mixing.mixed_documents(spark, clean, str(tmp_path))
    assert sum(len(r.text.split()) for r in mix.collect()) == 1.5 * 30 * 5
    assert set(expected) <= set(rows(mix))


def test_better_documents_come_first(documents):
    rows = documents(["w " * 10] * 2000, source=["a", "b"] * 1000).withColumn("q", F.when(F.col("doc_id") % 4 < 2, 4.0).otherwise(0.25))
    taken = mixing.mix(rows, (1, 1), 0.5, quality=F.col("q")).join(rows, "doc_id")
    good, poor = (r[0] for r in taken.groupBy("q").agg(F.sum("taken")).orderBy(F.desc("q")).select("sum(taken)").collect())
    assert good > 3 * poor


def test_best_fit_keeps_every_piece():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 101, 3000)
    packed = packing.best_fit(lengths, 100)
    assert sorted(p for row in packed for p in row) == list(range(3000))
    assert max(lengths[row].sum() for row in packed) <= 100
    assert len(packed) <= lengths.sum() / 100 * 1.05 + 1


def test_packed_ids_give_back_every_text(spark, documents):
    ranks = {bytes([b]): b for b in range(256)} | {b"th": 256, b"the": 257}
    texts = ["the other " * 40, "Zoë <|endoftext|>", None, "", "the", "the"]
    found = {}
    for row in packing.pack(spark, documents(texts), ranks, sequence_length=64).collect():
        ids, positions = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.positions, "<u4")
        assert len(ids) == row.segment_starts[-1] <= 64
        for k, (doc, offset) in enumerate(zip(row.doc_ids, row.offsets)):
            a, b = row.segment_starts[k : k + 2]
            assert positions[a:b].tolist() == list(range(b - a))
            found[doc, offset] = ids[a:b].tolist()
    names = {v: k for k, v in ranks.items()}
    for n, text in enumerate(texts):
        ids = [i for key in sorted(k for k in found if k[0] == n) for i in found[key]]
        assert b"".join(names[i] for i in ids).decode() == (text or "")


def test_items_inside_long_documents(spark, documents):
    rng = random.Random(6)
    words = [f"w{rng.randrange(500)}" for _ in range(6000)]
    item = [f"q{n}" for n in range(40)]
    texts = [" ".join(words[:3000] + item + words[3000:]), " ".join(words + item[:33]), " ".join(words + item[:20]), None, "q0 q1", " ".join(item).upper()]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "q0 q1"), (4, "q0 q1")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.n_shared) for r in contamination.find_items(documents(texts), items).collect()}
    assert got == {(0, 1, 36), (1, 1, 29), (5, 1, 36), (4, 4, 1)}


def test_credentials_and_their_owners(documents):
    # All credentials here are made up for the test.
    common, own = "AKIA" + "Q" * 16, "0123456789abcdef01234567"
    opaque = "Zx9" * 12
    texts = [f"é key {common} Password = 'hunter22' secret=token :abcdef1", f"x {common}", f"{common} {own}", f"a {opaque} b", None, ""]
    rows = {r.doc_id: r for r in credentials.find_credentials(documents(texts, source=["a", "b", "c", "a", "a", None])).collect()}
    assert rows[0].base_spans == "access:6:26,assign:27:47"
    assert (rows[0].n_example, rows[0].n_live) == (1, 1)
    assert rows[2].spans == f"access:0:20,hex:21:{21 + len(own)}"
    assert (rows[3].base_spans, rows[3].spans) == ("", "opaque:2:38")
    assert [rows[n].spans for n in (4, 5)] == ["", ""]


def test_paths_are_no_credentials(documents):
    # Made up for the test, as are the two keys.
    texts = [
        "see https://example.org/Docs/Guides/2024/Getting-Started_with_Spark",
        "/home/Build7/src/main/java/org/Example/Reports/MonthlySummary",
        "key q8ZkT2vLx9RbN4mWc7YpJ3hFs6DgA1eU",
        "at https://example.org/q8ZkT2vLx9RbN4mWc7YpJ3hFs6DgA1eV end",
    ]
    rows = {r.doc_id: r.n_opaque for r in credentials.find_credentials(documents(texts, source=["a", "b", "c", "d"])).collect()}
    assert rows == {0: 0, 1: 0, 2: 1, 3: 1}


def test_nearest_vectors_with_ties_and_unusable_rows(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(600, 8)).astype(np.float32)
    points[100:140] = points[7]
    rows = [(n, p.tolist()) for n, p in enumerate(points)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    vectors = spark.createDataFrame(rows, "id long, vector array<float>")
    got = {}
    for r in neighbours.nearest(vectors, vectors.where("id % 50 = 7 or id >= 900"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    exact = points.astype(np.float64)
    hits = 0
    for query in range(7, 600, 50):
        scores = exact @ exact[query]
        order = [n for n in np.lexsort((np.arange(600), -scores)) if n != query][:10]
        hits += len(set(order) & set(got[query]))
    assert set(got) == set(range(7, 600, 50))
    assert hits >= 0.9 * 120


def test_a_very_long_vector_leaves_other_neighbours_alone(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[11] *= 1e6
    points[12] *= 1e25
    points = points.astype(np.float32)
    vectors = spark.createDataFrame([(n, p.tolist()) for n, p in enumerate(points)], "id long, vector array<float>")
    got = {}
    for r in neighbours.nearest(vectors, vectors.where("id % 50 = 7"), k=10).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    exact, hits = points.astype(np.float64), 0
    for query in range(7, 1500, 50):
        order = [n for n in np.argsort(-(exact @ exact[query])) if n != query][:10]
        hits += len(set(order) & got[query])
    assert hits >= 0.98 * 300


def test_page_text(spark):
    rows = [
        (1, "http://a.x/b/1", "<div>Menu</div><div>One &amp; text</div>"),
        (2, "http://a.x/b/2", "<div>Menu</div><div>Two</div>"),
        (3, "http://c.x/", "<nav>Menu</nav><article><h1>T</h1><p>A <b>b</b>\n c<p>D<div class='comments'>Nice!</div></article><footer>F"),
        (4, None, None),
        (5, "http://a.x/b/3", "<main><script>'</p>'</script>cut off<!-- x"),
    ]
    got = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "One & text", 2: "Two", 3: "T\nA b c\nD", 4: "", 5: "cut off"}


def test_pages_with_a_marked_article_are_compared_too(spark):
    page = lambda n: f"<div>Site name</div><h1>Title {n}</h1><article><p>Story {n}</p><p>Same words</p></article><div class='ad'>Buy {n}</div>"
    rows = [(n, f"http://a.x/b/{n}", page(n)) for n in (1, 2)] + [(3, "http://c.x/1", page(3))]
    got = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Title 1\nStory 1\nSame words", 2: "Title 2\nStory 2\nSame words", 3: "Story 3\nSame words"}


def test_copies_of_a_page_keep_its_text(spark):
    story = "<div>A story that is told at several addresses</div><div>and goes on for a while</div>"
    rows = [
        (1, "http://a.x/b/1", f"<div>Menu</div>{story}"),
        (2, "http://a.x/b/1?utm_source=x", f"<div>Menu</div>{story}"),
        (3, "http://a.x/b/1?page=1", f"<div>Menu</div>{story}<div>3 s</div>"),
        (4, "http://a.x/b/2", "<div>Menu</div><div>Two</div>"),
        (5, "http://c.x/1", "<div>Only this</div>"),
        (6, "http://c.x/1?page=1", "<div>Only this</div>"),
    ]
    got = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "A story that is told at several addresses\nand goes on for a while"
    assert got == {1: text, 2: text, 3: f"{text}\n3 s", 4: "Two", 5: "Only this", 6: "Only this"}


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(9)
    for _ in range(500):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(9))] for _ in range(2))
        table = [[0] * (len(a) + 1) for _ in range(len(b) + 1)]
        for i, x in enumerate(b):
            for j, y in enumerate(a):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        common = [x for x, shared in zip(a, html_blocks.shared_lines(a, b)) if shared]
        rest = iter(b)
        assert len(common) == table[-1][-1] and all(x in rest for x in common)
