"""Near duplicates and repeated passages against plain Python on texts made up for the test."""

import hashlib
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import near_duplicates
from tidemark.llm.fm_index import WaveletMatrix
from tidemark.llm.near_duplicates import joining_links, near_duplicate_groups
from tidemark.llm.repeats import split_by_size, without_repeats
from tidemark.llm.signature_tree import SignatureTree, bitmap
from tidemark.llm.words import shingle_set, word_hashes
from tidemark.operators.components import connected


def _texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 5)))
    base = [[word() for _ in range(rng.randint(40, 160))] for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for b in base:
        for changes in (1, 3, 8):
            copy = list(b)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" \n".join(copy))
        texts.append(" ".join(base[0][:60] + b[20:]))
    texts += [texts[3], texts[3].upper(), None, "", " \t ", "one", "ONE", "one two", "same " * 300, "same " * 900, "x" * 3_000_000 + " end"]
    rng.shuffle(texts)
    return texts


def _groups(texts):
    sets = {}
    for n, text in enumerate(texts):
        words = [w for w in (text or "").translate({c: c + 32 for c in range(65, 91)}).split()]
        sets[n] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {n: n for n in sets}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {n: (len(sets[n]), find(n)) for n in sets}


def test_groups_equal_all_pairs(documents):
    texts = _texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(texts)).collect()}
    assert got == _groups(texts)


def _without_repeats(texts):
    first, expected = {}, {}
    for n, text in enumerate(texts):
        words, keep = (text or "").split(), None
        keep = [True] * len(words)
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i : i + 50]), n) < n:
                keep[i : i + 50] = [False] * 50
        kept = [w for w, k in zip(words, keep) if k]
        expected[n] = (len(words), len(words) - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest())
    return expected


def test_repeats_equal_brute_force(documents):
    texts = _texts()
    rows = without_repeats(documents(texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == _without_repeats(texts)
    assert sum(r.n_removed for r in rows) > 0


def test_a_footer_in_many_documents_is_never_indexed_at_once(spark, documents):
    rng = random.Random(7)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    footer = words(60)
    texts = [" ".join(words(70) + footer + words(70)) for _ in range(300)] + _texts()
    rows = without_repeats(documents(texts), index_words=2000).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == _without_repeats(texts)

    stretches = spark.createDataFrame([(n % 7 // 6, n, bytes(4 * 65)) for n in range(300)], "anchor long, id long, words binary")
    indexed, large = split_by_size(stretches, 65 * 50)
    assert {r.anchor for r in indexed.collect()} == {1} and {r.anchor for r in large.collect()} == {0}


def test_empty_tables(documents):
    empty = documents(["x"]).limit(0)
    assert near_duplicate_groups(empty).count() == 0
    assert without_repeats(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(100, 103), (103, 101)], "a long, b long")
    got = {r.node: r.component for r in connected(links).collect()}
    assert got == {**{n: 0 for n in range(41)}, 100: 100, 101: 100, 103: 100}


def test_signature_tree_keeps_every_similar_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, (20, 400)).astype(np.uint64)
    sets = [np.sort(np.append(rng.choice(b, 380, replace=False), rng.integers(0, 1 << 63, 5).astype(np.uint64))) for b in base for _ in range(6)]
    tree = SignatureTree(np.stack([bitmap(s) for s in sets]), np.array([len(s) for s in sets]), np.arange(len(sets)))
    found = {tuple(sorted(p)) for i, j in tree.pairs(0.75) for p in zip(i.tolist(), j.tolist())}
    similar = {(a, b) for a, b in combinations(range(len(sets)), 2) if a // 6 == b // 6}
    assert similar <= found
    assert len(found) < 3 * len(similar)


def test_wavelet_ranks():
    symbols = np.random.default_rng(1).integers(0, 37, 1000)
    matrix = WaveletMatrix(symbols, 36)
    for symbol, position in [(0, 0), (5, 1000), (36, 64), (17, 999), (36, 500)]:
        assert matrix.rank(np.array([symbol]), np.array([position]))[0] == (symbols[:position] == symbol).sum()


def test_word_hashes_do_not_depend_on_position():
    long = "ab " * 500_000 + "cd"
    assert len(set(word_hashes(long).tolist())) == 2
    assert word_hashes("x ab\ncd")[1:].tolist() == word_hashes(long)[-2:].tolist()
    assert len(shingle_set("A b c d e")) == 1 and (shingle_set("A b c d e") == shingle_set("a B c d E")).all()


def test_fewer_links_than_groups_join_all_that_is_similar():
    rng = random.Random(6)
    base = rng.sample(range(1 << 40), 60)
    sets = [np.sort(np.array(rng.sample(base, 54) + rng.sample(range(1 << 40), 4), np.uint64) << np.uint64(20)) for _ in range(120)]
    sets += [np.sort(np.array(rng.sample(range(1 << 40), 30), np.uint64) << np.uint64(20)) for _ in range(20)]
    groups = np.array([n // 2 for n in range(len(sets))])
    similar = lambda i, j: (c := len(np.intersect1d(sets[i], sets[j]))) >= 0.75 * (len(sets[i]) + len(sets[j]) - c)

    def classes(pairs):
        top = list(range(70))
        for a, b in pairs:
            a, b = top[groups[a]], top[groups[b]]
            top = [b if t == a else t for t in top]
        return [top.index(t) for t in top]

    links = joining_links(sets, groups, 0.75)
    assert len(links) < 70 and all(similar(i, j) for i, j in links)
    assert classes(links) == classes([(i, j) for i, j in combinations(range(len(sets)), 2) if similar(i, j)])


def test_large_buckets_get_further_centres(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TREE_MEMBERS", 3)
    texts = _texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(texts)).collect()}
    assert got == _groups(texts)


def test_further_centres_get_only_the_texts_they_may_resemble(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TREE_MEMBERS", 3)
    monkeypatch.setattr(near_duplicates, "SKETCH_MEMBERS", 1)
    rng = random.Random(3)
    common = [f"c{k}" for k in range(60)]
    # Made-up texts that share a fifth of their shingles, so they meet in buckets but are no near duplicates.
    texts = [" ".join(common + [f"w{rng.randrange(10**6)}" for _ in range(120)]) for _ in range(60)]
    seen = []
    verified = near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "_verified", lambda texts, *rest: seen.append(texts.count()) or verified(texts, *rest))
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(documents(texts)).collect()}
    assert got == {k: k for k in range(60)}
    assert seen[0] > 30
    assert all(count < seen[0] / 2 for count in seen[1:])


def test_only_texts_with_a_likely_partner_are_compared(spark, documents, monkeypatch):
    rng = random.Random(8)
    common = [f"c{k}" for k in range(60)]
    # Made-up texts that share a fifth of their shingles, and one pair that differs in a word.
    texts = [" ".join(common + [f"w{rng.randrange(10**6)}" for _ in range(120)]) for _ in range(40)]
    texts.append(texts[0] + " end")
    seen = []
    verified = near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "_verified", lambda texts, *rest: seen.append(texts.count()) or verified(texts, *rest))
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(documents(texts)).collect()}
    assert got == {k: 0 if k == 40 else k for k in range(41)}
    assert 2 <= seen[0] < 10


def test_texts_nobody_asks_for_are_left_out_before_they_travel(spark):
    texts = spark.range(200_000).select("id", F.lit("text").alias("text"))
    for wanted in (texts.where("id % 20 = 3"), texts.where("id = 7"), texts.limit(0)):
        ids = wanted.select("id")
        kept = near_duplicates._possible(texts, ids)
        assert kept.columns == texts.columns and ids.join(kept, "id", "left_anti").isEmpty()
        assert kept.count() - ids.count() < 200_000 / 10
