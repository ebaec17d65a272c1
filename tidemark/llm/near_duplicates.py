"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

Equal shingle sets are one class from the start. MinHash keys bring similar classes into
common buckets, where only classes whose sketches agree with another one's stay, so that few
texts have to travel. Each class is first compared with the smallest class of its buckets, which
settles most groups of any size with one comparison per member; very large buckets that
still hold different groups get further classes to compare with. What is left goes through a
signature tree, whose pairs are compared exactly where they can still join two groups. A pair at the threshold shares no bucket with probability below 1e-7.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rows import numbered
from tidemark.llm.signature_tree import SignatureTree, bitmap
from tidemark.llm.words import mixed, shingle_set
from tidemark.operators.components import connected
from tidemark.session import saved

KEYS = 20
SEEDS = mixed(np.arange(1, 2 * KEYS + 1, dtype=np.uint64)) | np.uint64(1)
TREE_MEMBERS = 4096
TREE_SHINGLES = 1 << 21
STAR_MEMBERS = 1024
MORE_CENTRES = 8
SKETCH_MEMBERS = 1024
BITMAP_BITS = 1 << 15
BITS_PER_ID = 16
MOST_BITMAPS = 1 << 13


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, sets, keys, sketches = [], [], [], []
        for text in batch.column(1):
            tokens = shingle_set(text.as_py(), size)
            counts.append(len(tokens))
            if len(tokens):
                least = np.array([(tokens * seed).min() for seed in SEEDS])
                pairs = mixed(least[0::2] ^ mixed(least[1::2] + np.arange(KEYS, dtype=np.uint64)))
                sets.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest())
                keys.append(pairs.view(np.int64))
                sketches.append(mixed(least).astype(np.uint8).tobytes())
            else:
                sets.append(None), keys.append([]), sketches.append(None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(counts, pa.int64()),
                pa.array(sets, pa.binary()),
                pa.array(keys, pa.list_(pa.int64())),
                pa.array(sketches, pa.binary()),
            ],
            names=["id", "n_shingles", "same", "keys", "sketch"],
        )


def least_agreement(similarity: float) -> int:
    """How many bytes of two sketches agree at least; similar sets miss it with probability below 2e-8."""
    n, k, missed = len(SEEDS), 0, 0.0
    while k < n:
        missed += math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
        if missed >= 2e-8:
            break
        k += 1
    return k


def _likely_members(buckets: DataFrame, similarity: float) -> DataFrame:
    """The rows (key, id, n_shingles, sketch) whose sketch agrees with another one of the bucket."""
    least = least_agreement(similarity)

    def likely(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = table["key"].to_numpy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, len(SEEDS))
        edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True]))) if len(keys) else []
        kept = np.zeros(len(keys), bool)
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            members = sketches[start:end]
            for k in range(start, end):
                kept[k] = ((members == sketches[k]).sum(axis=1) >= least).sum() > 1
        yield from table.select(["key", "id", "n_shingles"]).filter(pa.array(kept)).to_batches()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = []
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([*rest, batch])
                keys = table["key"].to_numpy()
                # The last bucket may go on in the next batch.
                last = int(np.searchsorted(keys, keys[-1]))
                yield from likely(table.slice(0, last))
                rest = table.slice(last).to_batches()
        if rest:
            yield from likely(pa.Table.from_batches(rest))

    return buckets.repartition("key").sortWithinPartitions("key").mapInArrow(search, "key long, id long, n_shingles long")


def _possible(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts whose id may be one of `wanted`: all that are, and about one in sixteen of the others.

    Every wanted id sets a bit, and only the bits are sent to the texts. So the texts that
    nobody asks for stay where they are.
    """
    maps = min(max(wanted.count() * BITS_PER_ID // BITMAP_BITS, 1), MOST_BITMAPS)
    place = F.pmod(F.xxhash64("id"), F.lit(maps * BITMAP_BITS))
    bits = wanted.groupBy(F.bitmap_bucket_number(place).alias("map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    byte = F.expr("conv(hex(substring(bits, cast(at div 8 as int) + 1, 1)), 16, 10)").cast("int")
    marked = texts.withColumn("map", F.bitmap_bucket_number(place)).withColumn("at", F.bitmap_bit_position(place))
    return marked.join(F.broadcast(bits), "map").where(F.getbit(byte, (F.col("at") % 8).cast("int")) == 1).select(texts.columns)


def _likely_pairs(large: DataFrame, sketches: DataFrame, similarity: float, turn: int) -> DataFrame:
    """Pairs (a, b) of one member of each large bucket with those of other groups whose sketches agree."""
    members = large.join(sketches, "id")
    centres = members.groupBy("key").agg(F.min_by(F.struct("id", "component", "sketch"), F.xxhash64(F.lit(turn), "id")).alias("centre"))
    places = F.sequence(F.lit(1), F.lit(len(SEEDS)))
    agreeing = F.filter(places, lambda k: F.col("sketch").substr(k, F.lit(1)) == F.col("centre.sketch").substr(k, F.lit(1)))
    pairs = members.join(centres, "key").where("component <> centre.component").where(F.size(agreeing) >= least_agreement(similarity))
    return pairs.select(F.col("centre.id").alias("a"), F.col("id").alias("b")).distinct()


def _verified(texts: DataFrame, pairs: DataFrame, similarity: float, size: int) -> DataFrame:
    """The pairs (a, b) whose exact similarity reaches the threshold.

    The pairs of one a are compared in shares of about STAR_MEMBERS, each of which gets the
    text of a once and streams past it.
    """
    shares = pairs.groupBy("a").agg(F.ceil(F.count("*") / STAR_MEMBERS).alias("shares"))
    share = F.pmod(F.xxhash64("b"), F.col("shares")).cast("int")
    members = pairs.join(shares, "a").select(F.col("b").alias("id"), "a", share.alias("share"), F.lit(1).alias("member"))
    centres = shares.select(
        F.col("a").alias("id"), "a", F.explode(F.sequence(F.lit(0), (F.col("shares") - 1).cast("int"))).alias("share"), F.lit(0).alias("member")
    )
    # Shares that no pair fell into need no centre, but cost next to nothing.
    placed = members.unionByName(centres).join(texts, "id").select("a", "share", "member", "id", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = np.empty(0, np.uint64)
        for batch in batches:
            found = []
            a, _, member, ids, text = (batch.column(k) for k in range(5))
            for k, is_member in enumerate(member.to_pylist()):
                tokens = shingle_set(text[k].as_py(), size)
                if not is_member:
                    centre = tokens
                    continue
                common = _overlap(centre, tokens)
                if common >= similarity * (len(centre) + len(tokens) - common):
                    found.append(k)
            yield pa.RecordBatch.from_arrays([a.take(pa.array(found, pa.int64())), ids.take(pa.array(found, pa.int64()))], names=["a", "b"])

    return placed.repartition("a", "share").sortWithinPartitions("a", "share", "member").mapInArrow(compare, "a long, b long")


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of common values of two sets."""
    both = np.sort(np.concatenate((a, b)))
    return int((both[1:] == both[:-1]).sum())


def joining_links(tokens: list[np.ndarray], groups: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links (i, j) that join all groups of the sets which any similar pair connects.

    The signature tree proposes pairs of different groups, which are compared exactly. Pairs
    of groups that are joined already need no comparison, so there are fewer links than groups.
    """
    top = {int(g): int(g) for g in groups}

    def find(group: int) -> int:
        while top[group] != group:
            top[group] = group = top[top[group]]
        return group

    maps = np.array([bitmap(t) for t in tokens])
    found, of = [], groups.tolist()
    for left, right in SignatureTree(maps, np.fromiter(map(len, tokens), np.int64, len(tokens)), groups).pairs(similarity):
        for i, j in zip(left.tolist(), right.tolist(), strict=True):
            a, b = find(of[i]), find(of[j])
            if a != b:
                common = _overlap(tokens[i], tokens[j])
                if common >= similarity * (len(tokens[i]) + len(tokens[j]) - common):
                    top[a] = b
                    found.append((i, j))
    return found


def _tree_links(buckets: DataFrame, texts: DataFrame, similarity: float, size: int) -> DataFrame:
    """Links (a, b) that join different groups of the same bucket."""

    def search(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        tokens = [shingle_set(text.as_py(), size) for text in table["text"]]
        found = np.array(joining_links(tokens, table["component"].to_numpy(), similarity), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    # A large bucket is cut into blocks, and every pair of blocks is searched on its own.
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int")))
    spread = buckets.withColumn("block", block).withColumn("other", other)
    return (
        spread.join(texts, "id")
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "component", "text")
        .groupBy("key", "low", "high")
        .applyInArrow(search, "a long, b long")
    )


def _open_buckets(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Members (key, id, n_shingles, component, blocks) of the buckets that hold different groups.

    Similar texts meet in many buckets; of those with the same members, one is enough.
    """
    component = F.coalesce("component", "id")
    grouped = buckets.select("key", "id", "n_shingles").join(groups, F.col("id") == F.col("node"), "left").select(
        "key", "id", "n_shingles", component.alias("component")
    )
    blocks = F.ceil(F.greatest(F.count("*") / TREE_MEMBERS, F.sum("n_shingles") / TREE_SHINGLES))
    members = [F.count("*").alias("members"), *(F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"ids_{k}") for k in range(2))]
    open_keys = (
        grouped.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), blocks.alias("blocks"), *members)
        .where("low < high")
        .groupBy("members", "ids_0", "ids_1")
        .agg(F.min("key").alias("key"), F.first("blocks").alias("blocks"))
        .select("key", "blocks")
    )
    return grouped.join(open_keys, "key")


def near_duplicate_groups(
    documents: DataFrame, similarity: float = 0.75, size: int = 5, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its id, n_shingles and component_id.

    Documents are linked when the Jaccard similarity of their sets of `size`-word shingles
    reaches `similarity`; component_id is the smallest id reachable by links. Texts with
    fewer words are one shingle; null and blank texts have none and stay alone.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    signed = texts.mapInArrow(
        lambda batches: _signatures(batches, size), "id long, n_shingles long, same binary, keys array<long>, sketch binary"
    ).transform(saved)
    classes = (
        signed.where("same is not null")
        .groupBy("same")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"), F.first("sketch").alias("sketch"))
        .transform(saved)
    )
    keyed = classes.select("id", "n_shingles", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    crowded = keyed.join(shared, "key").transform(saved)
    small = crowded.where(F.col("members") <= SKETCH_MEMBERS).join(classes.select("id", "sketch"), "id")
    likely = _likely_members(small.select("key", "id", "n_shingles", "sketch"), similarity)
    large = crowded.where(F.col("members") > SKETCH_MEMBERS).select("key", "id", "n_shingles")
    in_buckets = likely.unionByName(large).transform(saved)
    texts = _possible(texts, in_buckets.select("id").distinct()).transform(saved)
    centres = in_buckets.groupBy("key").agg(F.min("id").alias("a"))
    stars = in_buckets.join(centres, "key").where("id <> a").select("a", F.col("id").alias("b")).distinct()
    links = _verified(texts, stars, similarity, size).transform(saved)
    groups = connected(links).transform(saved)
    open_buckets = _open_buckets(in_buckets, groups).transform(saved)
    for turn in range(MORE_CENTRES):
        large = open_buckets.where("blocks > 1")
        if large.isEmpty():
            break
        pairs = _likely_pairs(large, classes.select("id", "sketch"), similarity, turn).transform(saved)
        if pairs.isEmpty():
            continue
        # Few texts take part in a turn, and only they are sent.
        paired = _possible(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        found = _verified(paired, pairs, similarity, size).transform(saved)
        if not found.isEmpty():
            links = links.unionByName(found)
            groups = connected(links).transform(saved)
            open_buckets = _open_buckets(open_buckets, groups).transform(saved)
    more = _tree_links(open_buckets, texts, similarity, size).transform(saved)
    if not more.isEmpty():
        groups = connected(links.unionByName(more)).transform(saved)

    representative = classes.select("same", F.col("id").alias("first"))
    return (
        signed.select("id", "n_shingles", "same")
        .join(representative, "same", "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "first", "id").alias("component_id"))
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, columns unchanged.

    Ids may be null, which counts as largest, or repeated: every row is a document of its own.
    """
    rows, key = numbered(documents)
    names = rows.select(F.col(key).alias("number"), "doc_id")
    groups = near_duplicate_groups(rows, id_col=key).join(names, F.col(key) == F.col("number"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select(F.col("first.number").alias(key))
    return rows.join(kept, key, "left_semi").select(documents.columns)
