"""Mix text sources to target weights with Efraimidis-Spirakis sampling.

Every source gets a share of the word budget by its weight, at most `max_epochs` times its
own size. A source is taken whole as often as its target allows; the rest of the target is
filled with documents in the order of exponential keys scaled by document quality, so that
better documents come in more often and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.rows import numbered
from tidemark.session import saved

NOT_SPACE = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null and empty texts."""
    pieces = F.size(F.split(text, SPACES))
    edges = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0) + F.when(text.rlike(r"[\x20\x09-\x0D]\z"), 1).otherwise(0)
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), pieces - edges).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_epochs: int) -> DataFrame:
    """Add weight and target to one row per source (source, source_size).

    Sources in code point order, null last, take the weights in turn. The budget,
    total_share times all sizes, is shared by weight; what a source cannot take beyond
    max_epochs times its size is shared again among the others until none is above. That
    end state is a common level per unit of weight, found by passing the sources in the
    order in which they fill up.
    """
    order = W.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rank = (F.row_number().over(order) - 1) % len(weights)
    sized = sizes.withColumn("weight", F.element_at(cycle, (rank + 1).cast("int"))).withColumn(
        "most", F.col("source_size") * float(max_epochs)
    )
    filling = W.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(W.unboundedPreceding, -1)
    rest = filling.rowsBetween(W.currentRow, W.unboundedFollowing)
    budget = F.sum("source_size").over(W.partitionBy()) * float(total_share)
    level = (budget - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levelled = sized.withColumn("level", level)
    capped = F.col("most") <= F.col("level") * F.col("weight")
    final = F.max(F.when(~capped, F.col("level"))).over(W.partitionBy())
    return levelled.withColumn(
        "target", F.when(capped | final.isNull(), F.col("most")).otherwise(F.least(final * F.col("weight"), F.col("most")))
    ).select("source", "source_size", "weight", "target")


def mix(
    documents: DataFrame,
    weights: Sequence[float],
    total_share: float,
    max_epochs: int = 2,
    quality: Column | None = None,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
    slices: int = 4096,
    size: Column | None = None,
    draw: Column | None = None,
) -> DataFrame:
    """One row per document: id, source, size, source_size, target and taken, in words.

    taken counts the words that the mix uses, repeats included: whole epochs of the source
    first, then documents by sampling key until the target is met; the one document at the
    border is taken in part, so every source meets its target to the word. `quality` is a
    positive weight of a document (null or not positive: 1). Null is a source of its own.
    Documents without words are never taken. Pass `size` if the words are counted already,
    and `draw` if another value than the id is to decide the sampling key.

    A source is not ordered in one task: the keys of a source fall into `slices` ranges whose
    sums are added up first, and only documents of one range are ordered together.
    """
    weight = F.lit(1.0) if quality is None else F.when(quality > 0, quality.cast("double")).otherwise(1.0)
    uniform = (F.pmod(F.xxhash64(F.lit("mix"), F.col(id_col) if draw is None else draw), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = documents.select(
        F.col(id_col).alias("id"),
        F.col(source).alias("source"),
        (word_count(F.col(text)) if size is None else size).alias("size"),
        (-F.log(uniform) / F.coalesce(weight, F.lit(1.0))).alias("key"),
    ).withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * slices).cast("int"))
    # Read once: the sizes feed the targets, the slice sums and the result.
    sized = sized.transform(saved)
    sums = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(
        sums.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, total_share, max_epochs
    )
    earlier = W.partitionBy("source").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    starts = sums.select("source", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("start"))
    plan = starts.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    placed = sized.join(
        plan.withColumnsRenamed({"source": "of", "slice": "part"}),
        F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")),
    )
    inside = W.partitionBy("source", "slice").orderBy("key", "id").rowsBetween(W.unboundedPreceding, -1)
    position = F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    left = words - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left - position))
    return placed.select(
        F.col("id").alias(id_col), F.col("source").alias(source), "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def by_quality_labels(documents: DataFrame, labels: DataFrame, *others: str) -> DataFrame:
    """The size of each document and its sampling weight: 2 if labelled good, 0.5 if poor, else 1.

    Words are counted before the join, so no text is shuffled. `others` are columns to keep.
    """
    weight = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0)
    rated = labels.groupBy("doc_id").agg(F.max("quality").alias("quality")).select("doc_id", weight.alias("sampling_weight"))
    return documents.select("doc_id", *others, "source", word_count(F.col("text")).alias("size")).join(rated, "doc_id", "left")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes: sources weigh 3, 1, 2 in turn and
    share one and a half times the corpus, none repeated more than twice."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return mixed(spark, documents, folder).select("doc_id", "size", "source_size", "target", "taken")


def mixed(spark: SparkSession, documents: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    rated = by_quality_labels(documents, spark.read.parquet(f"{folder}/labels.parquet"), *{id_col} - {"doc_id"})
    draw = F.coalesce("doc_id", id_col)
    return mix(rated, (3, 1, 2), 1.5, quality=F.col("sampling_weight"), id_col=id_col, size=F.col("size"), draw=draw)


def mixed_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The texts of the mix: a document once per epoch in which it is taken.

    The document at a source's border comes in with its first words only, joined by one
    space; n_chars is the length of the text that comes in, where there is such a column.
    """
    numbers, key = numbered(documents)
    parts = mixed(spark, numbers, folder, key).where("taken > 0").select(F.col(key).alias("number"), "size", "taken")
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    repeated = parts.withColumn("copy", F.explode(copies)).select(
        "number", F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size")).alias("words"), "size"
    )
    text = F.col("document.text")
    shortened = F.array_join(F.slice(F.split(F.trim(F.regexp_replace(text, SPACES, " ")), " "), 1, F.col("words").cast("int")), " ")
    # As one value, a document has no column that could clash with those of the mix.
    whole = numbers.select(F.col(key).alias("number"), F.struct(*documents.columns).alias("document"))
    rows = whole.join(repeated, "number").select(
        F.col("document").withField("text", F.when(F.col("words") < F.col("size"), shortened).otherwise(text)).alias("document")
    )
    if "n_chars" in documents.columns:
        length = F.length("document.text").cast(documents.schema["n_chars"].dataType)
        rows = rows.select(F.col("document").withField("n_chars", length).alias("document"))
    return rows.select("document.*")
