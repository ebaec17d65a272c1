"""Find test items of a benchmark inside documents of any length.

Items are partitioned by size. Each keeps a MinHash signature, its smallest shingle hashes,
just long enough for its partition that a document containing the threshold share of an
item must hold at least one of them. Documents are searched for these hashes, and every
hit is verified by exact shingle containment. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.mixing import SPACES
from tidemark.llm.sizes import broadcast_if_small
from tidemark.llm.rows import content_key, unused_name
from tidemark.session import saved


def _shingles(text: Column, words: int) -> Column:
    """Hashes of all runs of `words` lower-cased words, with repeats; a shorter text is one
    run, null and blank texts have none."""

    def hashed(parts: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(parts) - words, F.lit(0)))
        # xxhash64 skips nulls, so past the end of a short text only its own words count.
        runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(parts, i + k) for k in range(words)]))
        return F.when(F.size(parts) > 0, runs).otherwise(F.array().cast("array<bigint>"))

    split = F.filter(F.split(F.lower(text), SPACES), lambda w: w != "")
    # As the argument of a lambda the words are split once, not once per run.
    return F.get(F.transform(F.array(F.coalesce(split, F.array().cast("array<string>"))), hashed), 0)


def find_items(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.75,
    words: int = 5,
    id_col: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Pairs (document, item, n_shared, n_item, containment) with containment >= threshold.

    Containment is the share of the item's distinct shingles that the document has. Items
    and documents without words are in no pair; equal items are reported under each id.
    """
    item_rows = (
        items.select(F.col(item_id).alias("id"), _shingles(F.col(item_text), words).alias("hashes"))
        .select(F.col("id").alias("item"), F.array_sort(F.array_distinct("hashes")).alias("wanted"))
        .where(F.size("wanted") > 0)
        .distinct()
        .withColumn("partition", F.floor(F.log2(F.size("wanted"))).cast("int"))
    )
    needed = F.size("wanted") - F.ceil(F.lit(threshold) * F.size("wanted")) + 1
    signed = item_rows.withColumn("length", F.max(needed).over(W.partitionBy("partition"))).transform(saved)
    signatures = signed.select("item", F.explode(F.slice("wanted", 1, F.col("length").cast("int"))).alias("hash"))
    signatures = broadcast_if_small(signatures.groupBy("hash").agg(F.collect_set("item").alias("items")).transform(saved))
    highest = signatures.agg(F.max("hash")).first()[0]
    hits = (
        documents.select(F.col(id_col).alias("id"), F.explode(_shingles(F.col(text), words)).alias("hash"))
        .where(F.col("hash") <= F.lit(highest))
        .join(signatures, "hash")
        .select("id", F.explode("items").alias("item"))
        .distinct()
        .join(broadcast_if_small(signed.select("item", "wanted")), "item")
        .groupBy("id")
        .agg(F.collect_list(F.struct("item", "wanted")).alias("candidates"))
        .transform(saved)
    )
    suspects = documents.select(F.col(id_col).alias("id"), F.col(text).alias("text")).join(
        broadcast_if_small(hits, 20_000), "id"
    )
    checked = (
        suspects.select("id", F.array_distinct(_shingles(F.col("text"), words)).alias("own"), F.explode("candidates").alias("candidate"))
        .select(
            F.col("id").alias(id_col),
            F.col("candidate.item").alias(item_id),
            F.size(F.array_intersect("own", "candidate.wanted")).alias("n_shared"),
            F.size("candidate.wanted").alias("n_item"),
        )
    )
    return (
        checked.withColumn("containment", F.col("n_shared") / F.col("n_item"))
        .where(F.col("containment") >= threshold)
        .distinct()
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds at least three quarters of a benchmark item, with the item."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return find_items(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item, whatever columns they have.

    Rows are told apart by their content, as equal rows hold the same items.
    """
    key = unused_name(documents, "content_key")
    rows = documents.withColumn(key, content_key(F.col("text")))
    found = find_items(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col=key).select(key).distinct().transform(saved)
    return rows.join(broadcast_if_small(found), key, "left_anti").select(documents.columns)
