"""Remove byte strings that an earlier document already has, whatever their alignment.

Strings of `length` bytes are compared: the suffixes of all texts, read only that far. They
are sorted by most-significant-digit passes, and suffixes that are still together after the
last pass are exactly the repeated strings.

The first digit deals suffixes over the cluster: it is the anchor, the least hash of the
GRAM-byte strings inside, which equal strings share. Neighbouring suffixes mostly have the
same anchor, so they travel together as one stretch of text, and only if another document
has that anchor too. The further digits are eight bytes each, sorted within a task. An anchor
with more text than a task should sort is dealt out again by a hash of the whole string.

Texts are worked on in blocks of about BLOCK_BYTES, the same ones in every pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import mixed

GRAM = 20
DIGIT = 8
PIECE = 1 << 20
BLOCK_BYTES = 1 << 22
SORTED_BYTES = 1 << 21
#: Bits of an anchor that are shuffled; anchors that agree in them only cost a comparison.
ANCHOR_BITS = np.uint64((1 << 48) - 1)
#: Text around an anchor is counted in this many bytes, rounded up.
QUANTUM = 256
FACTORS = mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)

#: What a block is told about its texts.
SHARED, BUSY, COPY = 0, 1, 2

_FOUND = "anchor long, check long, id long, block long, number long, start long, size long, bytes binary"
_RANGES = "block long, number long, first long, last long"


def _digits(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number that sorts like them."""
    return np.ndarray(max(0, len(data) - DIGIT + 1), ">u8", data, strides=(1,))


def _hashes(data: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash for every string of `length` bytes."""
    digits, n = _digits(data), len(data) - length + 1
    total = np.zeros(max(0, n), np.uint64)
    for k, at in enumerate([*range(0, length - DIGIT, DIGIT), length - DIGIT] if n > 0 else ()):
        total += digits[at : at + n] * FACTORS[seed + k]
    return mixed(total)


def _anchors(data: np.ndarray, length: int) -> np.ndarray:
    """The anchor of every string of `length` bytes."""
    low = _hashes(data, GRAM)
    span, wanted = 1, length - GRAM + 1
    while span < wanted:
        step = min(span, wanted - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    return low


def equal_strings(data: np.ndarray, at: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the strings starting at `at` have an equal one in their group.

    Returns their numbers and the numbers of their classes, in order of the classes. One
    pass per digit; whatever is alone in its group by then takes no part in the next pass.
    """
    digits, left = _digits(data), np.arange(len(at))
    for depth in [*range(0, length - DIGIT, DIGIT), length - DIGIT]:
        digit = digits[at[left] + depth].astype(np.uint64)
        order = np.lexsort((digit, group))
        left, digit, group = left[order], digit[order], group[order]
        first = np.append(True, (digit[1:] != digit[:-1]) | (group[1:] != group[:-1]))[: len(left)]
        group = np.cumsum(first)
        several = np.bincount(group)[group] > 1
        left, group = left[several], group[several]
    return left, group


class _Block:
    """The texts of a block, end to end, and the stretches of equal anchors in them."""

    def __init__(self, texts: pa.Table) -> None:
        column = pa.concat_arrays(texts["text"].cast(pa.large_binary()).chunks)
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        self.data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.starts, self.ends = bounds[:-1] - bounds[0], bounds[1:] - bounds[0]
        self.rows = texts["row"].to_numpy()
        # Equal in every pass, however the texts of the block are ordered.
        self.numbers = np.unique(self.rows, return_inverse=True)[1]

    def stretches(self, length: int, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, strings, anchor) of the stretches in texts that are no copies."""
        inside = np.zeros(len(self.data), bool)
        for start, end, copy in zip(self.starts.tolist(), self.ends.tolist(), np.isin(self.rows, copies).tolist(), strict=True):
            if not copy and end - start >= length:
                inside[start : end - length + 1] = True
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
        for piece in range(0, len(self.data) - length + 1, PIECE):
            anchors = _anchors(self.data[piece : piece + PIECE + length - 1], length)
            at = np.flatnonzero(inside[piece : piece + len(anchors)])
            if len(at):
                anchors = anchors[at]
                edges = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1)))
                found.append((at[edges] + piece, np.diff(np.append(edges, len(at))), anchors[edges] & ANCHOR_BITS))
        starts, strings, anchors = (np.concatenate(part) for part in zip(*found, strict=True))
        return starts, strings, anchors

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Numbers of the texts that hold the positions."""
        return np.searchsorted(self.ends, positions, "right")


def _values(notes: pa.Table, kind: int) -> np.ndarray:
    return notes["value"].to_numpy()[notes["kind"].to_numpy() == kind]


def _list_anchors(texts: pa.Table, notes: pa.Table, length: int) -> pa.Table:
    """Distinct anchors of a block, with the amount of text around them."""
    anchors = size = np.empty(0, np.int64)
    if texts.num_rows:
        _, strings, found = _Block(texts).stretches(length, _values(notes, COPY))
        order = np.argsort(found)
        found, strings = found[order], strings[order]
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
        anchors = found[first].view(np.int64)
        size = np.add.reduceat(strings + length - 1, first) if len(first) else size
    block = texts["block"][0].as_py() if texts.num_rows else 0
    return pa.table({"anchor": anchors, "block": np.full(len(anchors), block), "size": -(-size // QUANTUM)})


def _whole_groups(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """Join batches sorted by their first column into tables of about `least` bytes that no group crosses."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        keys = batch.column(0).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if size >= least and last:
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, last)])
            held = [batch.slice(last)]
            size = held[0].nbytes
    if held:
        yield pa.Table.from_batches(held)


def _shared(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Tell each block which of its anchors other blocks have too, and which of them are busy."""
    for table in _whole_groups(batches, 1 << 20):
        anchors, size = table["anchor"].to_numpy(), table["size"].to_numpy()
        first = np.append(True, anchors[1:] != anchors[:-1])
        group = np.cumsum(first) - 1
        several = np.bincount(group)[group] > 1
        busy = np.add.reduceat(size, np.flatnonzero(first))[group] * QUANTUM > most
        kind = np.where(busy, BUSY, SHARED)[several]
        columns = [pa.array(table["block"].to_numpy()[several]), pa.array(kind, pa.int32()), pa.array(anchors[several])]
        yield pa.RecordBatch.from_arrays(columns, names=["block", "kind", "value"])


def _cut(texts: pa.Table, notes: pa.Table, length: int) -> pa.Table:
    """The stretches of a block whose anchor another text has.

    Around busy anchors each string goes on its own, as a hash without its bytes, and only
    from the first text of the block that has it; what later texts repeat is settled here,
    and so are whole copies.
    """
    names = ["anchor", "check", "id", "block", "number", "start", "size", "bytes"]
    kinds = [*[pa.int64()] * 7, pa.binary()]
    if not texts.num_rows:
        return pa.table([pa.array([], k) for k in kinds], names=names)
    block = _Block(texts)
    starts, strings, anchors = block.stretches(length, _values(notes, COPY))
    owner = block.text_at(starts)
    order = np.lexsort((owner, anchors))
    near = (anchors[order][1:] == anchors[order][:-1]) & (owner[order][1:] != owner[order][:-1])
    here = anchors[order][1:][near]
    busy = np.isin(anchors, _values(notes, BUSY).view(np.uint64))
    chosen = np.flatnonzero(~busy & np.isin(anchors, np.concatenate((here, _values(notes, SHARED).view(np.uint64)))))
    ids = texts["id"].to_numpy()

    def rows(key: np.ndarray, check: pa.Array, at: np.ndarray, size: np.ndarray, content: pa.Array) -> pa.Table:
        text = block.text_at(at)
        places = [ids[text], np.full(len(at), texts["block"][0].as_py()), block.numbers[text], at - block.starts[text], size]
        return pa.table([pa.array(key.view(np.int64)), check, *map(pa.array, places), content], names=names)

    at, size = starts[chosen], strings[chosen]
    content = pa.array([block.data[a : a + n + length - 1].tobytes() for a, n in zip(at.tolist(), size.tolist(), strict=True)], pa.binary())
    found = [rows(anchors[chosen], pa.nulls(len(at), pa.int64()), at, size, content)]

    def settled(at: np.ndarray, size: np.ndarray) -> pa.Table:
        return rows(mixed(at.astype(np.uint64)), pa.nulls(len(at), pa.int64()), at, size, pa.nulls(len(at), pa.binary()))

    copies = np.flatnonzero(np.isin(block.rows, _values(notes, COPY)))
    found.append(settled(block.starts[copies], (block.ends - block.starts)[copies] - length + 1))
    if busy.any():
        at = np.concatenate([np.arange(a, a + n) for a, n in zip(starts[busy].tolist(), strings[busy].tolist(), strict=True)])
        key, check = np.empty(len(at), np.uint64), np.empty(len(at), np.uint64)
        for a in range(0, len(at), PIECE):
            part = at[a : a + PIECE]
            inside = block.data[part[0] : part[-1] + length]
            key[a : a + PIECE] = _hashes(inside, length, 16)[part - part[0]]
            check[a : a + PIECE] = _hashes(inside, length, 32)[part - part[0]]
        id_ = ids[block.text_at(at)]
        order = np.lexsort((at, id_, check, key))
        first = np.append(True, (key[order][1:] != key[order][:-1]) | (check[order][1:] != check[order][:-1]))
        least = id_[order][np.flatnonzero(first)][np.cumsum(first) - 1]
        later = np.sort(at[order][id_[order] > least])
        # Texts of one id share what is first, so each of its places goes on.
        open_ = order[id_[order] == least]
        found.append(rows(key[open_], pa.array(check[open_].view(np.int64)), at[open_], np.ones(len(open_), np.int64), pa.nulls(len(open_), pa.binary())))
        if len(later):
            edges = np.flatnonzero(np.append(True, later[1:] != later[:-1] + 1))
            found.append(settled(later[edges], np.diff(np.append(edges, len(later)))))
    return pa.concat_tables(found)


def _repeated(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of the table, first, last) of the byte ranges that a text with a smaller id has too."""
    codes = pa.concat_arrays(table["bytes"].chunks).dictionary_encode()
    of, contents = codes.indices.to_numpy(), codes.dictionary
    ids, anchors = table["id"].to_numpy(), table["anchor"].to_numpy()
    # Equal stretches are sorted once, for the least id that has them.
    owner = np.full(len(contents), np.iinfo(np.int64).max)
    np.minimum.at(owner, of, ids)
    anchor = np.empty(len(contents), np.int64)
    anchor[of] = anchors
    bounds = np.frombuffer(contents.buffers()[1], np.int32)[: len(contents) + 1].astype(np.int64)
    data = np.frombuffer(contents.buffers()[2], np.uint8)
    strings = np.diff(bounds) - length + 1
    offsets = np.concatenate(([0], np.cumsum(strings)))
    within = np.arange(offsets[-1]) - np.repeat(offsets[:-1], strings)
    earliest = np.repeat(owner, strings)
    _, members = np.unique(anchor, return_inverse=True)
    compared = np.flatnonzero(np.repeat(np.bincount(members)[members] > 1, strings))
    at = (np.repeat(bounds[:-1], strings) + within)[compared]
    same, group = equal_strings(data, at, np.repeat(members, strings)[compared], length)
    if len(same):
        same = compared[same]
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        least = np.minimum.reduceat(earliest[same], first)
        earliest[same] = np.repeat(least, np.diff(np.append(first, len(group))))
    size = strings[of]
    row = np.repeat(np.arange(len(of)), size)
    place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    later = np.flatnonzero(earliest[offsets[of][row] + place] < ids[row])
    row, place = row[later], place[later]
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1))[: len(row)])
    last = np.append(first[1:], len(row))[: len(first)] - 1
    start = table["start"].to_numpy()[row[first]]
    return row[first], start + place[first], start + place[last] + length


def _search(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Byte ranges to remove, from stretches and single strings sorted by anchor."""

    def ranges(table: pa.Table, row: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
        places = (table[name].to_numpy()[row] for name in ("block", "number"))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*places, first, last)], names=["block", "number", "first", "last"])

    for table in _whole_groups(batches, SORTED_BYTES):
        has_bytes = table["bytes"].is_valid().to_numpy()
        stretches = table.filter(pa.array(has_bytes))
        if stretches.num_rows:
            yield ranges(stretches, *_repeated(stretches, length))
        if has_bytes.all():
            continue
        rest = table.filter(pa.array(~has_bytes))
        start, ids = rest["start"].to_numpy(), rest["id"].to_numpy()
        end = start + rest["size"].to_numpy() + length - 1
        single = rest["check"].is_valid().to_numpy()
        key, check = rest["anchor"].to_numpy(), rest["check"].fill_null(0).to_numpy()
        order = np.lexsort((ids, check, key))
        order = order[single[order]]
        first = np.append(True, (key[order][1:] != key[order][:-1]) | (check[order][1:] != check[order][:-1]))[: len(order)]
        later = order[ids[order] > ids[order][np.flatnonzero(first)][np.cumsum(first) - 1]] if len(order) else order
        gone = np.concatenate((np.flatnonzero(~single), later))
        yield ranges(rest, gone, start[gone], end[gone])


def _remove(texts: pa.Table, ranges: pa.Table) -> pa.Table:
    """Lengths and digest of the texts of a block without the ranges."""
    names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    if not texts.num_rows:
        return pa.table([pa.array([], k) for k in (*[pa.int64()] * 4, pa.string())], names=names)
    block = _Block(texts)
    order = np.argsort(block.numbers)
    low, high = (np.searchsorted(block.numbers[order], ranges["number"].to_numpy(), side) for side in ("left", "right"))
    # A row that occurs several times in the table loses the same bytes each time.
    each = np.repeat(np.arange(len(low)), high - low)
    text = order[low[each] + np.arange(len(each)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)]
    first = block.starts[text] + ranges["first"].to_numpy()[each]
    last = block.starts[text] + ranges["last"].to_numpy()[each]
    size = len(block.data) + 1
    gone = np.cumsum(np.bincount(first, minlength=size) - np.bincount(last, minlength=size))[:-1] > 0
    removed, spans, digests = [], [], []
    for start, end in zip(block.starts.tolist(), block.ends.tolist(), strict=True):
        part = gone[start:end]
        removed.append(int(part.sum()))
        spans.append(int((part[1:] & ~part[:-1]).sum()) + bool(len(part) and part[0]))
        digests.append(hashlib.sha256(block.data[start:end][~part] if removed[-1] else block.data[start:end]).hexdigest())
    columns = [texts["named"].combine_chunks(), pa.array(block.ends - block.starts), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests)]
    return pa.table(columns, names=names)


def without_repeated_bytes(
    documents: DataFrame,
    length: int = 50,
    id_col: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
    busy_bytes: int = SORTED_BYTES,
) -> DataFrame:
    """One row per document: its id, n_bytes, n_removed, n_spans and kept_sha256.

    A byte of the UTF-8 text goes if it lies in a string of `length` bytes, GRAM at least,
    that also starts in a document with a smaller id; strings are judged on the input and
    never cross documents. n_spans counts the removed runs, kept_sha256 is the digest of the
    bytes left, joined. Null texts are empty. A null id counts as the largest, and documents
    that share an id remove nothing from each other. Anchors with more than `busy_bytes` of
    text around them are dealt out string by string; the result is the same.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    whole = documents.select(F.col(id_col).cast("long").alias("named"), content.alias("text"))
    total = whole.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("text", "named"), F.lit(total // block_bytes + 1))
    # A row is known by its hash within its block.
    texts = whole.select(
        "named",
        F.coalesce("named", F.lit((1 << 63) - 1)).alias("id"),
        F.xxhash64("named", "text").alias("row"),
        block.alias("block"),
        F.col("text").cast("binary").alias("text"),
    )
    # Whole copies are settled by their digest and take no part in the sort.
    digests = texts.where(F.octet_length("text") >= length).select("id", "row", "block", F.md5("text").alias("same"))
    originals = digests.groupBy("same").agg(F.min("id").alias("first"))
    copies = digests.join(originals, "same").where("id > first").select(F.col("block").alias("block"), F.lit(COPY).alias("kind"), F.col("row").alias("value"))

    blocks = texts.groupBy("block")
    listed = blocks.cogroup(copies.groupBy("block")).applyInArrow(
        lambda left, right: _list_anchors(left, right, length), "anchor long, block long, size long"
    )
    shared = listed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(lambda b: _shared(b, busy_bytes), "block long, kind int, value long")
    stretches = blocks.cogroup(shared.unionByName(copies).groupBy("block")).applyInArrow(lambda left, right: _cut(left, right, length), _FOUND)
    ranges = stretches.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(lambda b: _search(b, length), _RANGES)
    return (
        blocks.cogroup(ranges.groupBy("block"))
        .applyInArrow(_remove, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
        .withColumnRenamed("id", id_col)
    )


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    return without_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
