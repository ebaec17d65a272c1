"""Repeated byte strings against plain Python on texts made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from tidemark.llm.byte_repeats import equal_strings, without_repeated_bytes


def _texts():
    rng = random.Random(8)
    line = lambda n: "".join(rng.choices("ab é\n", k=n))
    common = line(170)
    base = [line(rng.randint(30, 500)) for _ in range(25)]
    texts = base + [a[: rng.randrange(200)] + common + b[rng.randrange(100) :] for a, b in zip(base, reversed(base), strict=True)]
    texts += [a[: len(a) // 2] + "x" + a[len(a) // 2 :] for a in base[:10]]
    texts += [base[3], base[3], common, "z" * 49, "z" * 49, "z" * 50, "z" * 51, "ab" * 700, "ba" * 90, None, None, "", "c" * 300 + line(60)]
    rng.shuffle(texts)
    return texts


def _expected(rows, length=50):
    first, texts = {}, [(n, (t or "").encode()) for n, t in rows]
    for n, text in texts:
        for k in range(len(text) - length + 1):
            part = text[k : k + length]
            first[part] = min(first.get(part, n), n)
    found = []
    for n, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if first[text[k : k + length]] < n:
                gone[k : k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        found.append((n, len(text), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest()))
    return sorted(found)


@pytest.mark.parametrize(("block_bytes", "busy_bytes"), [(1 << 22, 1 << 21), (1500, 1 << 21), (1500, 0), (1 << 22, 300)])
def test_equals_plain_python(documents, block_bytes, busy_bytes):
    texts = _texts()
    got = without_repeated_bytes(documents(texts), block_bytes=block_bytes, busy_bytes=busy_bytes)
    assert sorted(map(tuple, got.collect())) == _expected(list(enumerate(texts)))


def test_repeated_and_missing_ids(spark):
    text = "A sentence that is long enough to count as a repeated passage, surely."
    rows = [(5, text), (5, text), (5, text + "!"), (None, text), (None, "-" + text), (2, "short")]
    got = without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"))
    removed = sorted((r.doc_id is None, r.n_bytes, r.n_removed) for r in got.collect())
    assert removed == sorted([(False, 70, 0), (False, 70, 0), (False, 71, 0), (True, 70, 70), (True, 71, 70), (False, 5, 0)])


def test_very_long_text_and_clashing_columns(spark):
    long = "".join(random.Random(1).choices("abcdefgh", k=3_000_000))
    rows = [(1, long, 1, 1, 1), (2, long[1_000_000:2_500_000] + "end", 2, 2, 2)]
    got = without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string, id int, block int, row int"))
    assert {(r.doc_id, r.n_removed, r.n_spans) for r in got.collect()} == {(1, 0, 0), (2, 1_500_000, 1)}


def test_empty_table(spark):
    assert without_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_passes_leave_exactly_the_equal_strings():
    data = np.frombuffer(b"".join(random.Random(2).choices([b"a", b"b"], k=5000)), np.uint8)
    at, length = np.arange(len(data) - 12), 12
    found, group = equal_strings(data, at, np.zeros(len(at), np.int64), length)
    classes = {}
    for n in at.tolist():
        classes.setdefault(data[n : n + length].tobytes(), []).append(n)
    expected = sorted(c for c in classes.values() if len(c) > 1)
    assert sorted(sorted(found[group == g].tolist()) for g in np.unique(group)) == expected
