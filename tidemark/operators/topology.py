"""Concentrator topology of the current inventory: roots, depths and components.

Each device names at most one upstream concentrator, so the graph is a
functional graph: following parents from any node ends at a root or in a
cycle. Roots and depths are found by pointer jumping (each round doubles the
distance covered), so the number of distributed join rounds is about
``log2(nodes)`` however long the chains are, and no node's neighbourhood is
ever gathered in one task. The rounds join by shuffle: broadcasting the state in
each of them would send it through the driver again and again. Lineage is cut every few rounds by writing the
state under the session's shared checkpoint folder and reading it back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import session
from tidemark.functions import json as J

PARENT_PATH = "$.topology.CONCENTRADOR"
_CHECKPOINT_EVERY = 3


def parents(snap: DataFrame, path: str = PARENT_PATH) -> DataFrame:
    """``key, parent``: the upper-cased concentrator when it is another node, else null."""
    d = J.with_doc(snap.select("key", "value"))
    cand = d.select("key", J.upper_key(J.string_at(F.col("doc"), path)).alias("cand"))
    known = snap.select(F.col("key").alias("pk")).hint("merge")
    joined = cand.join(known, cand["cand"] == known["pk"], "left")
    parent = F.when(F.col("pk").isNotNull() & (F.col("pk") != F.col("key")), F.col("pk"))
    return joined.select("key", parent.alias("parent"))


def _rounds(spark, n: int) -> int:
    return max(1, math.ceil(math.log2(max(n, 2))) + 1)


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` under this run's folder and read it back, cutting its lineage."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _cut(df: DataFrame, i: int, folder: str, phase: str) -> DataFrame:
    if i % _CHECKPOINT_EVERY == _CHECKPOINT_EVERY - 1:
        return _written(df, folder, f"{phase}-{i}")
    return df


def rollup(snap: DataFrame, path: str = PARENT_PATH) -> DataFrame:
    """``key, parent, root, depth`` for every node of the snapshot.

    A node's root is where its parent chain ends; when the chain enters a
    cycle, the root is the cycle's least key. ``depth`` counts parent steps
    from the node to its root.
    """
    spark = snap.sparkSession
    folder = session.run_folder(spark, "topology")
    par = _written(parents(snap, path), folder, "parents")
    rounds = _rounds(spark, par.count())

    # Phase 1: after 2**rounds steps every node sits on its terminal cycle (a
    # root is a cycle of one); the least key seen over that many steps from
    # there is the cycle's least key.
    st = par.select("key", F.coalesce("parent", "key").alias("a"), F.col("key").alias("m"))
    for i in range(rounds):
        nxt = st.select(F.col("key").alias("j"), F.col("a").alias("ja"), F.col("m").alias("jm")).hint("merge")
        st = (st.join(nxt, st["a"] == nxt["j"])
              .select("key", F.col("ja").alias("a"), F.least("m", "jm").alias("m")))
        st = _cut(st, i, folder, "cycle")
    cyc = st.select(F.col("key").alias("j"), F.col("m").alias("cycle_min")).hint("merge")
    roots = st.join(cyc, st["a"] == cyc["j"]).select("key", F.col("cycle_min").alias("root"))

    # Phase 2: cut the edge leaving each root, then count steps to it.
    forest = (par.join(roots.hint("merge"), "key")
              .select("key", "parent", "root",
                      F.when(F.col("key") == F.col("root"), F.lit(None))
                      .otherwise(F.col("parent")).alias("up")))
    forest = _written(forest, folder, "forest")
    st = forest.select("key", F.coalesce("up", "key").alias("a"),
                       F.when(F.col("up").isNull(), 0).otherwise(1).alias("d"))
    for i in range(rounds):
        nxt = st.select(F.col("key").alias("j"), F.col("a").alias("ja"), F.col("d").alias("jd")).hint("merge")
        st = (st.join(nxt, st["a"] == nxt["j"])
              .select("key", F.col("ja").alias("a"), (F.col("d") + F.col("jd")).alias("d")))
        st = _cut(st, i, folder, "depth")
    return (forest.join(st.hint("merge"), "key")
            .select("key", "parent", "root", F.col("d").cast("int").alias("depth")))


def upstream(links: DataFrame) -> DataFrame:
    """``key, upstream, steps``: each device above a node once, with the parent steps to it.

    ``links`` has the columns of :func:`parents`. Every round doubles the distance covered,
    until one finds nothing new; around a cycle a node is never above itself.
    """
    folder = session.run_folder(links.sparkSession, "upstream")
    jump = _written(links.where("parent IS NOT NULL").select("key", F.col("parent").alias("far")), folder, "jump-0")
    known, found, span = jump.select("key", F.col("far").alias("upstream"), F.lit(1).alias("steps")), jump.count(), 1
    while True:
        beyond = known.select(F.col("key").alias("far"), "upstream", (F.col("steps") + span).alias("steps"))
        reached = known.unionByName(jump.join(beyond, "far").select("key", "upstream", "steps"))
        known = _written(reached.where("key <> upstream").groupBy("key", "upstream").agg(F.min("steps").alias("steps")),
                         folder, f"known-{span}")
        before, found = found, known.count()
        if found == before:
            return known
        onward = jump.select(F.col("key").alias("far"), F.col("far").alias("farther"))
        span *= 2
        jump = _written(jump.join(onward, "far").select("key", F.col("farther").alias("far")), folder, f"jump-{span}")


def components(rolled: DataFrame) -> DataFrame:
    """Connected groups of the undirected concentrator graph.

    In a functional graph every weakly connected component holds exactly one
    terminal cycle or root, so nodes sharing a root form one component.
    """
    per_root = rolled.groupBy("root").agg(F.min("key").alias("component"),
                                          F.count(F.lit(1)).alias("size"))
    return rolled.join(per_root.hint("merge"), "root").select("key", "component", "size")
