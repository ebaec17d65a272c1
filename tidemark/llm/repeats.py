"""Remove passages that an earlier document already has.

A passage is a run of `length` words. Passages are routed by their anchor, the smallest hash
of the phrases inside, so equal passages meet in one shard; only text around anchors that
several documents share is sent at all. Each shard builds an FM-index of the distinct
stretches of text it received and streams them through it by backward search. Anchors with
more text than an index should hold are settled passage by passage with a grouped minimum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import distinct
from tidemark.llm.fm_index import PhraseIndex
from tidemark.llm.sizes import broadcast_if_small
from tidemark.llm.words import mixed, windows, word_hashes
from tidemark.session import saved

PHRASE = 10
SHARD_WORDS = 1 << 20
BUSY_ANCHOR = 10_000


def _extremes(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest phrase hash of every passage of `length` words."""
    low = high = windows(words, PHRASE)
    span, wanted = 1, length - PHRASE + 1
    while span < wanted:
        step = min(span, wanted - span)
        low, high = np.minimum(low[:-step], low[step:]), np.maximum(high[:-step], high[step:])
        span += step
    return low, high


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, same, anchors = [], [], []
        for text in batch.column(1):
            words = word_hashes(text.as_py())
            counts.append(len(words))
            long_enough = len(words) >= length
            same.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest() if long_enough else None)
            anchors.append(distinct(_extremes(words, length)[0]).view(np.int64) if long_enough else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(same, pa.binary()), pa.array(anchors, pa.list_(pa.int64()))],
            names=["id", "n_words", "same", "anchors"],
        )


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut texts into stretches whose passages have the same shared anchor."""
    for batch in batches:
        out: dict[str, list] = {"anchor": [], "content": [], "id": [], "start": [], "words": []}
        for id_, text, shared, busy in zip(*(batch.column(k) for k in range(4)), strict=True):
            words = word_hashes(text.as_py())
            # Half of each word's hash is enough to tell passages around one anchor apart.
            short = words.astype(np.uint32)
            low, high = _extremes(words, length)
            wanted = np.isin(low, np.array(shared.as_py(), np.int64).view(np.uint64))
            # An anchor with very many surroundings is divided further by the largest phrase.
            split = np.isin(low, np.array(busy.as_py(), np.int64).view(np.uint64))
            key = np.where(split, mixed(low ^ mixed(high)), low)
            edges = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (wanted[1:] != wanted[:-1]), [True])))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                if wanted[a]:
                    stretch = short[a : b + length - 1].tobytes()
                    out["anchor"].append(key[a].view(np.int64))
                    out["content"].append(hashlib.blake2b(stretch, digest_size=16).digest())
                    out["id"].append(id_.as_py())
                    out["start"].append(a)
                    out["words"].append(stretch)
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), kinds, strict=True)], names=list(out))


def _search(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Index and search the stretches of whole anchors, about SHARD_WORDS words at a time."""
    contents: list[bytes] = []
    texts: list[np.ndarray] = []
    owners: list[int] = []
    size, anchor = 0, None

    def found() -> pa.RecordBatch:
        earliest = PhraseIndex(texts, np.array(owners, np.int64), PHRASE, length // PHRASE).earliest_owners()
        return pa.RecordBatch.from_arrays(
            [pa.array(contents, pa.binary()), pa.array([e.tobytes() for e in earliest], pa.binary())], names=["content", "earliest"]
        )

    for batch in batches:
        for key, content, owner, words in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
            if key != anchor and size >= SHARD_WORDS:
                yield found()
                contents, texts, owners, size = [], [], [], 0
            anchor = key
            contents.append(content)
            texts.append(mixed(np.frombuffer(words, np.uint32).astype(np.uint64)))
            owners.append(owner)
            size += len(texts[-1])
    if texts:
        yield found()


def _word_ranges(stretches: Iterable[tuple[int, int, np.ndarray]], length: int) -> pa.RecordBatch:
    """Word ranges of the repeated passages of stretches (id, start, which passages are repeated)."""
    ids, starts, ends = [], [], []
    for id_, start, repeated in stretches:
        edges = np.flatnonzero(np.diff(np.concatenate(([False], repeated, [False])).view(np.int8)))
        ids += [id_] * (len(edges) // 2)
        starts += (start + edges[0::2]).tolist()
        ends += (start + edges[1::2] + length - 1).tolist()
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], names=["id", "first", "last"]
    )


def _covered(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Word ranges of each stretch that lie in passages with an earlier owner."""
    for batch in batches:
        rows = zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True)
        yield _word_ranges(((id_, start, np.frombuffer(earliest, np.int64) < id_) for id_, start, earliest in rows), length)


def _passages(stretch: bytes, length: int) -> np.ndarray:
    """A hash for every passage of a stretch."""
    return windows(mixed(np.frombuffer(stretch, np.uint32).astype(np.uint64)), length).view(np.int64)


def _listed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(anchor, id, words) to a row (anchor, id, passage) for every distinct passage."""
    for batch in batches:
        rows, found, size = [], [], 0
        for row, words in enumerate(batch.column(2)):
            rows.append(row)
            found.append(distinct(_passages(words.as_py(), length)))
            size += len(found[-1])
            if size >= SHARD_WORDS or row == batch.num_rows - 1:
                of = pa.array(np.repeat(rows, [len(f) for f in found]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(of), batch.column(1).take(of), pa.array(np.concatenate(found))], names=["anchor", "id", "passage"]
                )
                rows, found, size = [], [], 0


def _not_new(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Word ranges of each stretch (id, start, words, new) whose passages are not among its new ones."""
    for batch in batches:
        rows = zip(*(batch.column(k) for k in range(4)), strict=True)
        yield _word_ranges(
            (
                (id_.as_py(), start.as_py(), ~np.isin(_passages(words.as_py(), length), np.array(new.as_py() or [], np.int64)))
                for id_, start, words, new in rows
            ),
            length,
        )


def _ranges_by_passage(stretches: DataFrame, length: int) -> DataFrame:
    """Ranges (id, first, last) of repeated words, for anchors with any amount of text.

    The minimum per passage is combined before it is shuffled, and each passage is then new
    in one document only, so what many documents share is never gathered or joined by key.
    """
    listed = stretches.select("anchor", "id", "words").mapInArrow(lambda b: _listed(b, length), "anchor long, id long, passage long")
    new = listed.groupBy("anchor", "passage").agg(F.min("id").alias("id")).groupBy("anchor", "id").agg(F.collect_list("passage").alias("new"))
    return (
        stretches.join(new, ["anchor", "id"], "left")
        .select("id", "start", "words", "new")
        .mapInArrow(lambda b: _not_new(b, length), "id long, first long, last long")
    )


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, digests = [], [], []
        for text, copy, ranges in zip(*(batch.column(k) for k in range(1, 4)), strict=True):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            keep = np.full(len(words), not copy.as_py())
            for part in ranges.as_py() or ():
                keep[part["first"] : part["last"]] = False
            counts.append(len(words))
            removed.append(len(words) - int(keep.sum()))
            digests.append(hashlib.sha256(b" ".join(compress(words, keep))).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests)],
            names=["id", "n_words", "n_removed", "kept_sha256"],
        )


def split_by_size(stretches: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Stretches whose anchors have at most `most` words in all, and the other ones."""
    size = F.sum(F.length("words")) / np.dtype(np.uint32).itemsize
    large = stretches.groupBy("anchor").agg(size.alias("size")).where(F.col("size") > most).select("anchor").transform(saved)
    large = broadcast_if_small(large)
    return stretches.join(large, "anchor", "left_anti"), stretches.join(large, "anchor", "left_semi")


def repeated_ranges(texts: DataFrame, length: int = 50, index_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame]:
    """What to remove from texts (id, text): whole copies and word ranges.

    The first table has (id, copy) for every document, where copy says that an earlier
    document has the same sequence of at least `length` words. The second has (id, first,
    last) ranges of words, last exclusive, for the other documents. `length` is a multiple
    of ten. Anchors with more than `index_words` words are not indexed; the ranges are the same.
    """
    marked = texts.mapInArrow(
        lambda b: _anchors(b, length), "id long, n_words long, same binary, anchors array<long>"
    ).transform(saved)
    # Equal word sequences have equal anchors, so only one document of each class goes on.
    originals = (
        marked.where("same is not null").groupBy("same").agg(F.min("id").alias("original"), F.first("anchors").alias("anchors"))
    )
    copies = marked.select("id", "same").join(originals.select("same", "original"), "same", "left").select(
        "id", F.coalesce(F.col("original") < F.col("id"), F.lit(False)).alias("copy")
    )
    anchored = originals.select(F.col("original").alias("id"), F.explode("anchors").alias("anchor"))
    shared = anchored.groupBy("anchor").agg(F.count("*").alias("owners")).where("owners > 1")
    anchors = anchored.join(shared, "anchor").groupBy("id").agg(
        F.collect_list("anchor").alias("shared"),
        F.collect_list(F.when(F.col("owners") > BUSY_ANCHOR, F.col("anchor"))).alias("busy"),
    )
    stretches = (
        texts.join(anchors, "id")
        .select("id", "text", "shared", "busy")
        .mapInArrow(lambda b: _stretches(b, length), "anchor long, content binary, id long, start int, words binary")
        .transform(saved)
    )
    indexed, large = split_by_size(stretches, index_words)
    earliest = (
        indexed.groupBy("anchor", "content")
        .agg(F.min("id").alias("owner"), F.first("words").alias("words"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .select("anchor", "content", "owner", "words")
        .mapInArrow(lambda b: _search(b, length), "content binary, earliest binary")
    )
    ranges = (
        indexed.select("content", "id", "start")
        .join(earliest, "content")
        .select("id", "start", "earliest")
        .mapInArrow(lambda b: _covered(b, length), "id long, first long, last long")
    )
    return copies, ranges.unionByName(_ranges_by_passage(large, length))


def without_repeats(
    documents: DataFrame, length: int = 50, id_col: str = "doc_id", text: str = "text", index_words: int = SHARD_WORDS
) -> DataFrame:
    """One row per document: its id, n_words, n_removed and kept_sha256.

    A word goes if it lies in a run of `length` words that also occurs in a document with a
    smaller id; runs are judged on the input. kept_sha256 is the digest of the words left,
    joined by one space. Null texts have no words.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    copies, ranges = repeated_ranges(texts, length, index_words)
    merged = ranges.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    return (
        texts.join(copies.join(merged, "id", "left"), "id")
        .select("id", "text", "copy", "ranges")
        .mapInArrow(_keep, "id long, n_words long, n_removed long, kept_sha256 string")
        .withColumnRenamed("id", id_col)
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
