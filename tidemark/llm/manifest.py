"""A Merkle manifest: digests that tell later whether a copy of a table is still the same.

Every row is a leaf. The leaves of a source form one tree in the order of their ids, and the
tops of these trees form another one whose top, the root, stands for the whole table. A node
is the SHA-256 of up to FANOUT digests below it.

Only every second level is stored. A proof needs the siblings on the way from a leaf to the
root; the levels in between are computed again from the stored nodes of the aligned subtree
at hand, used, and not kept. No step holds more than the nodes of one such subtree together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.session import saved

FANOUT = 16
SUBTREE = FANOUT * FANOUT

_PATH = "array<struct<before string, after string>>"


def leaf(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or `-` for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _parents(digests: Column) -> Column:
    """The next level: one digest for every FANOUT digests, the last run may be shorter."""
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(digests, run * FANOUT + 1, FANOUT), ""), 256))


def _siblings(digests: Column, index: Column) -> Column:
    """The other digests of the run that `index` lies in, before and after it."""
    inside = F.pmod(index, F.lit(FANOUT))
    return F.struct(
        F.array_join(F.slice(digests, index - inside + 1, inside), "").alias("before"),
        F.array_join(F.slice(digests, index + 2, FANOUT - 1 - inside), "").alias("after"),
    )


def _placed(nodes: DataFrame) -> DataFrame:
    """Add each node's position in its tree, by id, and the size of the tree.

    Rows are sorted over all partitions; only row counts per partition and tree are added up.
    """
    order = ["tree", "id", "digest"]
    part = F.shiftright("at", 33)
    sorted_rows = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = sorted_rows.withColumn("at", F.monotonically_increasing_id()).transform(saved)
    counts = rows.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = W.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    shifts = counts.select(
        "tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    return rows.withColumn("part", part).join(shifts, ["tree", "part"]).select(
        "tree", "size", (F.col("at") + F.col("shift")).alias("position"), "id", "digest"
    )


def _subtrees(nodes: DataFrame, *others: str) -> DataFrame:
    """One row per aligned subtree of up to SUBTREE stored nodes, in order."""
    block = F.floor(F.col("position") / SUBTREE)
    members = F.array_sort(F.collect_list(F.struct("position", "digest", *others)))
    return nodes.groupBy("tree", "size", block.alias("block")).agg(members.alias("nodes"))


def _grow(nodes: DataFrame, path: str) -> DataFrame:
    """Write the stored levels of all trees of the placed nodes; returns (tree, digest) of their tops."""
    spark = nodes.sparkSession
    nodes.write.parquet(f"{path}/0")
    level, tops = 0, None
    while True:
        stored = spark.read.parquet(f"{path}/{level}")
        done = stored.where("size = 1").select("tree", "digest")
        tops = done if tops is None else tops.unionByName(done)
        growing = stored.where("size > 1")
        if growing.isEmpty():
            return tops
        digests = _subtrees(growing).select("tree", "size", "block", _parents(F.col("nodes.digest")).alias("above"))
        top = F.when(F.col("size") > FANOUT, _parents(F.col("above"))[0]).otherwise(F.col("above")[0])
        level += 1
        digests.select(
            "tree", F.ceil(F.col("size") / SUBTREE).alias("size"), F.col("block").alias("position"), top.alias("digest")
        ).write.parquet(f"{path}/{level}")


def write_manifest(documents: DataFrame, path: str, columns: Sequence[str], id_col: str = "doc_id", source: str = "source") -> None:
    """Write the manifest of a table under `path`, which must not exist yet.

    `columns` are the values that a row's digest covers. Null is a source and an id of its
    own, ordered first; rows that share an id are ordered by digest. Of an empty table only
    empty levels are written.
    """
    # The name of a tree starts with a sign, so that null sorts before the empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    leaves = documents.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf([F.col(c) for c in columns]).alias("digest"))
    # Digests are computed once, not again for finding the ranges to sort by.
    tops = _grow(_placed(leaves.transform(saved)), f"{path}/rows")
    _grow(_placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest")), f"{path}/sources")


def _levels(spark: SparkSession, path: str) -> list[DataFrame]:
    """The stored levels under `path`, leaves first."""
    levels = [spark.read.parquet(f"{path}/0")]
    while not levels[-1].where("size > 1").isEmpty():
        levels.append(spark.read.parquet(f"{path}/{len(levels)}"))
    return levels


def _ways(levels: list[DataFrame], beyond: DataFrame, *others: str) -> DataFrame:
    """For each node of the first level the siblings on its way to the root.

    `beyond` has the way of every tree's top. Upper levels hold one node for SUBTREE nodes
    below, so their ways are small beside the leaves.
    """
    above = None
    for level in reversed(range(len(levels))):
        kept = others if level == 0 else ()
        nodes = levels[level]
        ways = nodes.where("size = 1").join(beyond, "tree").select("tree", "position", "digest", *kept, "way")
        if above is not None:
            parent = above.select("tree", F.col("position").alias("block"), F.col("way").alias("rest"))
            subtrees = _subtrees(nodes.where("size > 1"), *kept).join(parent, ["tree", "block"])
            each = subtrees.select(
                "tree", "size", "rest", F.col("nodes.digest").alias("digests"), _parents(F.col("nodes.digest")).alias("parents"), F.posexplode("nodes").alias("index", "node")
            )
            near = _siblings(F.col("digests"), F.col("index"))
            far = _siblings(F.col("parents"), F.floor(F.col("index") / FANOUT).cast("int"))
            own = F.when(F.col("size") > FANOUT, F.array(near, far)).otherwise(F.array(near))
            ways = ways.unionByName(each.select("tree", "node.*", F.concat(own, "rest").alias("way")))
        above = ways
    return above


def audit(documents: DataFrame, path: str, columns: Sequence[str], id_col: str = "doc_id") -> DataFrame:
    """Check a table against the manifest under `path`: one row per row of the manifest.

    leaf, subroot and root are the digests in the manifest, proof_sha256 the digest of all
    siblings between leaf and root. folded_root is what the row that `documents` has now
    gives with these siblings, and verified whether that is the root. A row that is missing
    now has a null folded_root and is not verified; rows that the manifest lacks are not
    listed. Ids should be unique: of rows that share one, the least digest is compared.
    """
    spark = documents.sparkSession
    trees = _levels(spark, f"{path}/sources")
    root = trees[-1].where("size = 1").select(F.col("digest").alias("root"))
    top = spark.createDataFrame([("", [])], f"tree string, way {_PATH}")
    beyond = _ways(trees, top, "id").select(F.col("id").alias("tree"), F.col("digest").alias("subroot"), "way")

    now = documents.select(F.col(id_col).alias("now_id"), leaf([F.col(c) for c in columns]).alias("now")).groupBy("now_id").agg(F.min("now").alias("now"))
    rows = _levels(spark, f"{path}/rows")
    rows[0] = rows[0].join(now, F.col("id").eqNullSafe(F.col("now_id")), "left").drop("now_id")
    folded = F.aggregate("way", F.col("now"), lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))
    proof = F.sha2(F.array_join(F.transform("way", lambda s: F.concat(s["before"], s["after"])), ""), 256)
    proven = _ways(rows, beyond.select("tree", "way"), "id", "now").select(
        "tree", F.col("id").alias(id_col), F.col("digest").alias("leaf"), proof.alias("proof_sha256"), folded.alias("folded_root")
    )
    # One row per source, and a single root.
    return (
        proven.join(beyond.select("tree", "subroot"), "tree")
        .crossJoin(F.broadcast(root))
        .select(id_col, "leaf", "subroot", "root", "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
    )
