"""Spelling variants against all pairs, on words made up for the test."""

import random
from collections import Counter

import pytest

from tidemark.llm import spelling


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _expected(counts):
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return rows


def _words():
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(700)}
    words |= {"common" + "".join(rng.choices("xyzuvw", k=3)) + "ending" for _ in range(150)}
    words |= {"aaaaa", "aaaaaa", "aaaaaaa", "a" * 5000, "a" * 5001, "a" * 2500 + "b" + "a" * 2500}
    return {w: rng.choice((3, 4, 6, 8, 16, 40, 100)) for w in sorted(words)}


def test_near_pairs_of_a_sorted_list():
    words = sorted(w for w in _words() if len(w) < 100)
    expected = {(i, j) for j, b in enumerate(words) for i, a in enumerate(words[:j]) if _one_edit(a, b)}
    assert sorted(spelling.near_pairs(words)) == sorted(expected)


@pytest.mark.parametrize("group_words", [8, 64])
def test_variants_equal_all_pairs(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    counts = _words()
    got = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in got.collect()} == _expected(counts)
    assert got.count() == len(counts)


def test_words_are_counted_over_whole_texts(documents):
    texts = ["Hello hello, HELLOÉ helloé!", None, "", "four 12345 worłds " * 3, "Later " * 200_000, "École ÉCOLE École école"]
    got = {r.word: r.n for r in spelling.word_counts(documents(texts), min_count=1).collect()}
    assert got == {"hello": 2, "helloÉ": 1, "helloé": 1, "later": 200_000, "École": 3, "école": 1}


def test_without_words(spark):
    none = spark.createDataFrame([], "doc_id long, text string, word string, n int")
    assert spelling.variants(spelling.word_counts(none)).isEmpty()


def test_counts_add_up_when_memory_is_short(documents, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 3)
    texts = [f"alpha{c}{d} bravo" for c in "abc" for d in "abc"] * 3
    got = {r.word: r.n for r in spelling.word_counts(documents(texts)).collect()}
    assert got == dict(Counter(" ".join(texts).split()))
