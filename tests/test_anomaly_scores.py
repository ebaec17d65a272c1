from tidemark.operators import analytics

COLUMNS = "topic string, partition int, offset bigint, ts timestamp, key string, measurement string, num double"


def _rows(spark, *values):
    return spark.createDataFrame([("t", 0, n, None, key, "m", float(v)) for n, (key, v) in enumerate(values)], COLUMNS)


def test_constant_and_missing_baselines(spark):
    history = _rows(spark, *[("flat", 5)] * 4, *[("busy", v) for v in (1, 2, 3, 4, 5)])
    recent = _rows(spark, ("flat", 5), ("flat", 5000), ("new", 1), ("busy", 3), ("busy", 900))
    got = {r.offset: (r.baseline, r.anomalous) for r in analytics.anomaly_scores(history, recent).collect()}
    assert got == {0: ("constant", False), 1: ("constant", True), 2: ("none", False), 3: ("spread", False), 4: ("spread", True)}
