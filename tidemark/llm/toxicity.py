"""Toxicity scores from a linear classifier over character n-grams.

Each hashed n-gram is a feature that is present or absent in a document. Its value is the
naive Bayes log-count ratio between toxic and other texts, and a logistic regression on
these scaled features gives the final weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import distinct
from tidemark.llm.characters import hashed_ngrams
from tidemark.llm.folds import held_out
from tidemark.session import saved

ORDERS = (4, 5, 6)
BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per bucket (0 for features left out) and the intercept."""

    weights: np.ndarray
    intercept: float


def _present(texts: list[str | None], chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, bucket) pairs, of the chosen buckets only if given, ordered by row."""
    found = []
    for rows, buckets in hashed_ngrams(texts, ORDERS, BITS):
        if chosen is not None:
            kept = np.flatnonzero(chosen[buckets])
            rows, buckets = rows[kept], buckets[kept]
        found.append(distinct((rows.astype(np.int64) << BITS) | buckets))
    pairs = distinct(np.concatenate(found)) if found else np.empty(0, np.int64)
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    per_class: int = 4000,
    features: int = 3000,
    smoothing: float = 1.0,
    penalty: float = 5e-3,
    steps: int = 200,
) -> ToxicityModel:
    """Train on at most `per_class` labelled documents of each class.

    The sample takes the smallest hashes of the document id, so reruns agree, and it
    bounds both what is broadcast (ids and labels) and what reaches the driver. Labels
    other than 0 and 1 are left out; a null text counts as empty. Without labelled rows
    every score is 0.5, and with one class only that class's side.
    """
    ids = labels.where(F.col(label).isin(0, 1)).select(id_col, F.col(label).cast("int").alias("label"))
    order = F.xxhash64(id_col)
    sample = ids.where("label = 1").orderBy(order, id_col).limit(per_class).unionByName(
        ids.where("label = 0").orderBy(order, id_col).limit(per_class)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buckets = _present(batch.column(1).to_pylist())
            ends = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            packed = buckets.astype(np.uint32)
            blobs = [packed[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(blobs, pa.binary())], names=["label", "features"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for label, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                totals[label, np.frombuffer(blob, np.uint32)] += 1
        used = np.flatnonzero(totals.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in totals)], names=["bucket", "clean", "toxic"])

    found = documents.select(id_col, F.col(text).alias("text")).join(F.broadcast(sample), id_col)
    extracted = found.select("label", "text").mapInArrow(extract, "label int, features binary").transform(saved)
    total, toxic = extracted.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not total:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0)
    # Only the strongest features leave the executors.
    of_toxic = (F.col("toxic") + smoothing) / (toxic + 2 * smoothing)
    of_clean = (F.col("clean") + smoothing) / (total - toxic + 2 * smoothing)
    strongest = (
        extracted.mapInArrow(count, "bucket long, clean long, toxic long")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .select("bucket", F.log(of_toxic / of_clean).alias("ratio"), F.sqrt(F.col("clean") + F.col("toxic")).alias("support"))
        .orderBy(F.desc(F.abs("ratio") * F.col("support")), "bucket")
        .limit(features)
        .toArrow()
    )
    buckets, ratio = strongest["bucket"].to_numpy(), strongest["ratio"].to_numpy()
    column = np.full(1 << BITS, -1, np.int32)
    column[buckets] = np.arange(len(buckets))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [column[np.frombuffer(blob, np.uint32)] for blob in batch.column(1).to_pylist()]
            lists = pa.array([c[c >= 0] for c in kept], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["label", "columns"])

    chosen = extracted.mapInArrow(choose, "label int, columns array<int>").toArrow().combine_chunks()
    target = chosen["label"].to_numpy().astype(np.float64)
    present = [np.asarray(c, np.int64) for c in chosen["columns"].to_pylist()]
    rows = np.repeat(np.arange(len(present)), [len(c) for c in present])
    weights, intercept = _regress(rows, np.concatenate(present), ratio, target, penalty, steps)
    full = np.zeros(1 << BITS, np.float32)
    full[buckets] = weights * ratio
    return ToxicityModel(full, intercept)


def _regress(
    rows: np.ndarray, columns: np.ndarray, scale: np.ndarray, target: np.ndarray, penalty: float, steps: int
) -> tuple[np.ndarray, float]:
    """Logistic regression on the features scale[column], both classes weighing the same (Adam)."""
    share = target.mean()
    balance = np.where(target == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9)) / len(target)
    values = scale[columns]
    size = len(scale)
    weights = np.zeros(size + 1)
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, weights[columns] * values, len(target)) + weights[size]
        error = balance * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target)
        slope = np.append(np.bincount(columns, error[rows] * values, size) + penalty * weights[:size], error.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        weights -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:size], float(weights[size])


def _probability(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    rows, buckets = _present(texts, model.weights != 0)
    margin = np.bincount(rows, model.weights[buckets], len(texts)) + model.intercept
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def score(
    spark: SparkSession, documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its id and score, the probability that the text is toxic.

    Null and empty texts score as texts without any feature.
    """
    shared = spark.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probability = pa.array(_probability(shared.value, batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), probability], names=[id_col, "score"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, F.col(text).alias("text")).mapInArrow(rate, f"`{id_col}` {kind}, score double")


def trained_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """A model learnt on the folder's labels outside the held-out fold."""
    training = spark.read.parquet(f"{folder}/documents.parquet").where(~held_out(F.col("doc_id")))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    return fit(training, labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the fold it belongs to."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return score(spark, documents, trained_model(spark, folder)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents without those predicted toxic, whatever columns they have.

    Texts are scored where they are read, so no row needs a key and nothing is shuffled.
    """
    shared = spark.sparkContext.broadcast(trained_model(spark, folder))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = _probability(shared.value, batch.column("text").to_pylist()) < 0.5
            yield batch.filter(pa.array(clean))

    return documents.mapInArrow(keep, documents.schema)
