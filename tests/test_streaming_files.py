"""The file streams read every landed record once, however the landing is laid out."""

import pytest
from pyspark.sql import functions as F

from tidemark.plans import queries
from tidemark.streaming import jobs

TABLES = ("inventory_feed", "alarm_feed", "metric_feed", "tail_marks", "feed_profiles")


@pytest.fixture(scope="module")
def spread_folder(spark, sf001, tmp_path_factory):
    """The landed tables as folders of three files, offsets interleaved between the files."""
    root = str(tmp_path_factory.mktemp("spread"))
    for name in TABLES:
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name.endswith("feed"):
            rows = rows.repartition(3, F.col("offset") % 3)
        rows.write.parquet(f"{root}/{name}.parquet")
    return root


def _positions(rows):
    return sorted(tuple(r) for r in rows.select("topic", "partition", "offset").collect())


def test_folder_table_in_one_trigger_equals_batch(spark, spread_folder):
    columns = ["topic", "partition", "offset", "matched", "dim_partition", "dim_offset"]
    stream = jobs.enrich_asof_stream(spark, spread_folder).select(*columns)
    batch = queries.job_alarms(spark, spread_folder).select(*columns)
    assert batch.count() > 0
    assert sorted(map(str, stream.collect())) == sorted(map(str, batch.collect()))


def test_interleaved_files_over_several_triggers_emit_each_alarm_once(spark, spread_folder, tmp_path):
    t = queries.Tables(spark, spread_folder)
    jobs.run_enrichment(spark, spread_folder, t.profile("alarms"), "alarm_feed.parquet", t.marks,
                        str(tmp_path / "out"), str(tmp_path / "checkpoint"), max_files_per_trigger=1)
    got = jobs.live.read_output(spark, str(tmp_path / "out"))
    assert _positions(got) == _positions(queries.job_alarms(spark, spread_folder))


def test_reject_counts_do_not_depend_on_file_order(spark, spread_folder):
    got = {(r.side, r.reason): r.records for r in jobs.reject_counts_stream(spark, spread_folder).collect()}
    rows = queries.reject_counts(spark, spread_folder).where("profile = 'alarms'").collect()
    assert got == {(r.side, r.reason): r.records for r in rows}
