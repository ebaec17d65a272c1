"""Approximate nearest neighbours by inner product, one proximity graph per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.proximity_graph import ProximityGraph
from tidemark.llm.sizes import broadcast_if_small
from tidemark.session import saved

SHARDS = 8
SHARD_ROWS = 250_000
SEEN_CELLS = 1 << 26
SCORED_CELLS = 1 << 23


def _usable(vector: Column) -> Column:
    """True for vectors that have a direction: no nulls, no NaN or infinity, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _band(vector: Column) -> Column:
    """A number that vectors share if their norms differ by less than a factor of four.

    Norm 1 lies in the middle of its band, so rounding does not part unit vectors.
    """
    largest = F.array_max(F.transform(vector, lambda x: F.abs(x.cast("double"))))
    squares = F.aggregate(vector, F.lit(0.0), lambda s, x: s + (x.cast("double") / largest) ** 2)
    return F.floor((F.log2(largest) + F.log2(squares) / 2) / 2 + 0.5).cast("int")


def _products(asked: np.ndarray, base: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Inner products in double precision of each query with the points found for it; -inf where none was."""
    scores = np.empty(found.shape)
    step = max(1, SCORED_CELLS // (found.shape[1] * base.shape[1]))
    for at in range(0, len(asked), step):
        points = base[found[at : at + step]].astype(np.float64)
        scores[at : at + step] = np.matmul(points, asked[at : at + step, :, None].astype(np.float64))[:, :, 0]
    return np.where(found >= 0, scores, -np.inf)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = 128) -> DataFrame:
    """The k nearest vectors of each query by inner product: (query_id, rank, vec_id, score).

    Both inputs have (id, vector). A query's own id is no result; ties go to the smaller id;
    a query gets fewer rows where fewer vectors exist. Null, zero and non-finite vectors take
    no part, and vectors meet only those of their own length. Equal vectors are one point of
    a graph with their k + 1 smallest ids, which is all that a result can show.

    Points of similar norm are spread over shards of at most SHARD_ROWS on average, so a very
    long vector does not blur the distances between others. A task builds the graph of a shard
    and streams all queries through it by beam search; all points met are ranked by exact scores.
    """
    usable = vectors.where(_usable(F.col("vector"))).select("id", "vector")
    smallest = W.partitionBy("vector").orderBy("id")
    points = (
        usable.withColumn("place", F.row_number().over(smallest))
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .select(F.get("ids", 0).alias("point"), "ids", "vector", F.size("vector").alias("length"), _band(F.col("vector")).alias("band"))
        .transform(saved)
    )
    size = points.count()
    shards = max(SHARDS, -(-size // SHARD_ROWS))
    # Each band has its share of the shards, and one at least.
    bands = points.groupBy("length", "band").agg(F.ceil(F.count("*") * shards / max(size, 1)).cast("int").alias("parts")).transform(saved)
    total = bands.agg(F.coalesce(F.sum("parts"), F.lit(1))).first()[0]
    bands = broadcast_if_small(bands)
    part = F.pmod(F.xxhash64("point"), F.col("parts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    # Bands and their parts are numbered together.
    shard = lambda number: (F.col("band").cast("long") * (1 << 32) + number).alias("shard")
    asked = queries.where(_usable(F.col("vector"))).withColumn("length", F.size("vector")).join(bands, "length").withColumn("part", every)
    rows = points.join(bands, ["length", "band"]).select(
        "length", shard(part), F.lit(0).alias("asks"), F.col("point").alias("id"), "vector"
    ).unionByName(asked.select("length", shard(F.col("part")), F.lit(1).alias("asks"), "id", "vector"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, parts, graph, base = None, [], [], None, None
        for batch in batches:
            length, number, asks, own = (batch.column(c).to_numpy() for c in range(4))
            change = np.flatnonzero((length[1:] != length[:-1]) | (number[1:] != number[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *change], [*change, batch.num_rows], strict=True):
                block = batch.column(4).slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
                if now != (length[a], number[a]):
                    now, ids, parts, graph = (length[a], number[a]), [], [], None
                if not asks[a]:
                    ids.append(own[a:b])
                    parts.append(block)
                    continue
                if not parts:
                    continue
                if graph is None:
                    base, names = np.concatenate(parts), np.concatenate(ids)
                    # One more coordinate gives all points the same norm; near then means a large product.
                    scaled = base / np.abs(base).max().astype(np.float64)
                    norms = np.einsum("nd,nd->n", scaled, scaled)
                    graph = ProximityGraph(np.c_[scaled, np.sqrt(norms.max() - norms)])
                step = max(1, min(512, SEEN_CELLS // len(base)))
                for at in range(0, b - a, step):
                    asked = block[at : at + step]
                    scaled = asked / np.abs(asked).max(1, keepdims=True).astype(np.float64)
                    found = graph.search(np.c_[scaled, np.zeros(len(asked))].astype(np.float32), beam)[0]
                    scores = _products(asked, base, found)
                    best = np.lexsort((names[found], -scores))[:, : k + 1]
                    found, scores = np.take_along_axis(found, best, 1), np.take_along_axis(scores, best, 1)
                    row, column = np.nonzero(found >= 0)
                    hits, scores = found[row, column], scores[row, column]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[a:b][at : at + step][row]), pa.array(names[hits]), pa.array(scores)], names=["query_id", "point", "score"]
                    )

    # Every shard is a range of its own, so two shards seldom share a task.
    found = (
        rows.repartitionByRange(total, "length", "shard")
        .sortWithinPartitions("length", "shard", "asks")
        .mapInArrow(search, "query_id long, point long, score double")
    )
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.join(points.select("point", "ids"), "point")
        .select("query_id", "score", F.explode("ids").alias("vec_id"))
        .where("query_id <> vec_id")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(rows, rows.where("id % 20 = 0"))
