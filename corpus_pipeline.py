"""Turn raw documents into packed training sequences, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.contamination import drop_contaminated
from tidemark.llm.mixing import mixed_documents
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.packing import pack_with_vocabulary
from tidemark.llm.toxicity import drop_toxic
from tidemark.session import run_folder

#: Each stage takes (spark, documents, folder) and works on all that the stage before kept.
STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mixed_documents),
    ("packed sequences", pack_with_vocabulary),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of the folder.

    Every stage is written as Parquet under spark.checkpoint.dir and read again by the next,
    so a lost executor costs only tasks of the stage at hand.
    """
    root = run_folder(spark, "corpus")
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, rows, folder).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
