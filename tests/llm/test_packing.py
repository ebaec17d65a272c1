"""Texts that a tokenizer cannot take in one go, made up for the test."""

import os

import numpy as np

from tidemark.llm.packing import pack, read_ranks


def test_very_long_runs_decode_to_the_same_text(spark, documents):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    letters = {i: token for token, i in ranks.items()}
    texts = [" " * 10_000_000, "ab" * 5_000_000, "one two " + "\n" * 1024 + " three", "plain text", None, ""]
    found = {}
    for row in pack(spark, documents(texts), ranks).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        for doc, offset, a, b in zip(row.doc_ids, row.offsets, row.segment_starts[:-1], row.segment_starts[1:], strict=True):
            found.setdefault(doc, []).append((offset, b"".join(letters[i] for i in ids[a:b])))
    got = {doc: b"".join(text for _, text in sorted(segments)).decode() for doc, segments in found.items()}
    assert got == {n: text for n, text in enumerate(texts) if text}


def test_empty_table(spark, documents):
    assert pack(spark, documents([]), {bytes([n]): n for n in range(256)}).isEmpty()
