"""The device lookup that a stopped enrichment job holds in its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.plans.queries import Tables
from tidemark.streaming import enrich as live


def held_records(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What a restart on ``checkpoint`` will match against: ``key, partition, offset, value``.

    Read from the state that the last committed trigger left, which stays as it is. Stop the
    job first, so that no newer trigger replaces that state meanwhile.
    """
    live.configure(spark)
    # A job has several stateful operators, which know their variables by name.
    operator = (spark.read.format("state-metadata").load(checkpoint)
                .where(F.get_json_object("operatorProperties", "$.stateVariables[0].stateName") == "lookup")
                .select("operatorId").first()[0])
    state = (spark.read.format("statestore").option("operatorId", operator).option("stateVarName", "lookup")
             .load(checkpoint))
    # Every slice of a key holds the same record.
    return state.where("key.slice = 0").select(
        "user_map_key.key", F.col("user_map_value.dim_partition").alias("partition"),
        F.col("user_map_value.dim_offset").alias("offset"), F.col("user_map_value.dim_json").alias("value"))


def job_lookup_state(spark: SparkSession, folder: str) -> DataFrame:
    """Run the alarm enrichment over four pairs of landing files, stop it and list its lookup."""
    t = Tables(spark, folder)
    run = session.run_folder(spark, "lookup")
    for k in range(1, 5):
        sources = live.file_sources(spark, folder, f"inventory_landing_{k}.parquet", f"alarm_landing_{k}.parquet")
        live.start(live.keyed_union(*sources, t.profile("alarms"), t.marks), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return held_records(spark, f"{run}/checkpoint")
