"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.characters import hashed_ngrams
from tidemark.llm.folds import held_out

ORDERS = (1, 2, 3)
BITS = 16
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """languages[i] has the log probabilities weights[i] per bucket and the prior priors[i]."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn n-gram probabilities from every row with a text and a language.

    Each task adds up the n-grams of its rows per language and passes on one row per
    non-empty bucket; what reaches the driver is languages x 2**BITS numbers, whatever
    the number of documents. Rows without text or language teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            known, codes = np.unique(names.astype(str), return_inverse=True)
            for name, n in zip(known, np.bincount(codes), strict=True):
                totals.setdefault(name, np.zeros(1 << BITS, np.int64))
                documents[name] = documents.get(name, 0) + int(n)
            for rows, buckets in hashed_ngrams(batch.column(0).to_pylist(), ORDERS, BITS):
                of_row = codes[rows]
                for code in range(len(known)):
                    totals[known[code]] += np.bincount(buckets[of_row == code], minlength=1 << BITS)
        for name, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([name] * (len(used) + 1), pa.string()),
                    "bucket": pa.array(np.append(used, -1), pa.int32()),
                    "n": pa.array(np.append(counts[used], documents[name]), pa.int64()),
                }
            )

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = rows.mapInArrow(count, "lang string, bucket int, n long")
    table = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = np.array(table["lang"].to_pylist(), object)
    buckets, n = table["bucket"].to_numpy(), table["n"].to_numpy()
    languages = sorted(set(names))
    weights = np.zeros((len(languages), 1 << BITS), np.float32)
    priors = np.zeros(len(languages))
    for i, name in enumerate(languages):
        own = names == name
        priors[i] = np.log(n[own & (buckets < 0)].sum())
        counted = np.full(1 << BITS, 0.5)
        counted[buckets[own & (buckets >= 0)]] += n[own & (buckets >= 0)]
        weights[i] = np.log(counted / counted.sum())
    return LanguageModel(languages, weights, priors)


def identify(
    spark: SparkSession, documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its id, lang_pred and score, the posterior probability.

    The language is `und` with score 0 where the text is null or has no letter, and where
    nothing was learnt. Equal scores go to the first language by name.
    """
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            size = batch.num_rows
            total = np.tile(model.priors[:, None], (1, size))
            for rows, buckets in hashed_ngrams(batch.column(1).to_pylist(), ORDERS, BITS):
                first = int(rows[0]) if len(rows) else 0
                for i, weights in enumerate(model.weights):
                    part = np.bincount(rows - first, weights[buckets])
                    total[i, first : first + len(part)] += part
            certain = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            if model.languages and size:
                best = total.argmax(0)
                posterior = 1 / np.exp(total - total.max(0)).sum(0)
                names = np.where(certain, np.array(model.languages, object)[best], UNDETERMINED)
            else:
                posterior, names = np.zeros(size), np.full(size, UNDETERMINED, object)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.where(certain, posterior, 0.0))],
                names=[id_col, "lang_pred", "score"],
            )

    rows = documents.select(
        id_col, F.col(text).alias("text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters")
    )
    kind = documents.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(score, f"`{id_col}` {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from the rows outside the held-out fold."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(documents.where(~held_out(F.col("doc_id"))))
    return identify(spark, documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
