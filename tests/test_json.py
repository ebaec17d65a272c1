"""Decoding and keying rules on made-up payloads."""

import pytest
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.operators import feed_health
from tidemark.sources import feeds

OBJECTS = ['{"a":1}', ' {"a":1} \n', '{"a":1,"a":2}', '{"a":"}x"}', "{}",
           '{"a":[1,{"b":null}],"c":{}}']
MALFORMED = ["{'a':1}", '{"a":NaN}', '{"a":1,}', '{"a":1} x', '{"a":1}{"b":2}',
             '/*c*/{"a":1}', "[1]", "", None, "{bad", '"s"', '{"a":1}}', '{"a":1}]',
             '{"a":1},{"b":2}', '{"a":"{"}}', '{"a":"x', '{"a":[1', '{"a":1} ,', "null"]


def test_decode_is_strict(spark):
    df = spark.createDataFrame([(v,) for v in OBJECTS + MALFORMED], "value string")
    got = {r.value: r.ok for r in df.select("value", J.decode(F.col("value")).isNotNull().alias("ok")).collect()}
    assert all(got[v] for v in OBJECTS)
    assert not any(got[v] for v in MALFORMED)


def test_duplicate_names_last_wins(spark):
    df = spark.createDataFrame([('{"a":1,"a":2,"b":{"c":1,"c":[3]}}',)], "value string")
    assert df.select(J.encode(J.decode(F.col("value")))).first()[0] == '{"a":2,"b":{"c":[3]}}'


@pytest.mark.parametrize("text,key,reason", [
    ("straße/1", "STRASSE", None),
    ("Rtr-x/1/2", "RTR-X", None),
    ("/p", "", None),
    (" r1/p", " R1", None),
    ("r1", None, "no_delimiter"),
])
def test_fact_key_rules(spark, text, key, reason):
    import json
    df = spark.createDataFrame([(json.dumps({"alarmedObjectId": text}),)], "value string")
    k, r = J.fact_key(J.decode(F.col("value")), "$.alarmedObjectId")
    row = df.select(k.alias("k"), r.alias("r")).first()
    assert (row.k, row.r) == (key, reason)


def test_key_kinds(spark):
    vals = ['{"t":{"H":5}}', '{"t":{"H":null}}', '{"t":{}}', '{"t":[{"H":"x"}]}',
            '{"t":{"H":{"a":1}}}', '{"t":{"H":""}}']
    df = spark.createDataFrame([(v,) for v in vals], "value string")
    k, r = J.dimension_key(J.decode(F.col("value")), "$.t.H")
    got = [(x.k, x.r) for x in df.select(k.alias("k"), r.alias("r")).collect()]
    assert got == [(None, "key_not_string"), (None, "key_null"), (None, "key_missing"),
                   (None, "key_missing"), (None, "key_not_string"), ("", None)]
    k2, r2 = J.dimension_key(J.decode(F.col("value")), "$.t[0].H")
    assert df.select(k2).collect()[3][0] == "X"


def test_paths_are_checked():
    for bad in ["$..a", "$.a[*]", "a.b", "$.a[?(@.b)]"]:
        with pytest.raises(ValueError):
            J.check_path(bad)
    assert J.check_path("$.a[0].b") == "$.a[0].b"


def test_body_without_removes_only_exact_top_level_name(spark):
    df = spark.createDataFrame(
        [('{"enrichment":1,"Enrichment":2,"x":{"enrichment":3}}',)], "value string")
    body = df.select(J.body_without(J.decode(F.col("value")), "enrichment", F.col("value"))).first()[0]
    import json
    assert json.loads(body) == {"Enrichment": 2, "x": {"enrichment": 3}}


def test_duplicate_field_names_report(spark):
    # Made-up payloads; the second repeats "a" at the top and "c" twice inside "b".
    rows = [("t", 0, 1, None, None, '{"a":1,"b":2}'),
            ("t", 0, 2, None, None, '{"a":1,"a":2,"b":{"c":1,"c":2,"c":3},"d":["{\\"a\\":"]}'),
            ("t", 0, 3, None, None, '{"x":"\\"a\\":1, \\"a\\":2"}'),
            ("t", 0, 4, None, None, '{"l":[{"q":1,"q":1}]}')]
    df = spark.createDataFrame(rows, feeds.FEED_SCHEMA)
    got = {r.offset: (r.names, r.occurrences) for r in feed_health.duplicate_names(df).collect()}
    assert got == {2: (["a", "c"], 3), 4: (["q"], 1)}


def test_integer_at_rejects_small_fractions(spark):
    rows = spark.createDataFrame([('{"a":5}',), ('{"a":5.0}',), ('{"a":5.0000001}',)], "value string")
    got = [r[0] for r in rows.select(J.integer_at(J.decode(F.col("value")), "$.a")).collect()]
    assert got == [5, 5, None]


def test_numbers_compare_by_value(spark):
    same = [["100", "1e2", "100.0", "1.00E+2"], ["0", "-0", "0.0", "0e5"], ["-0.05", "-5e-2"], ["1e400", "10e399"],
            ['{"a 1.0":[1.0,"1.0"]}', '{"a 1.0":[1,"1.0"]}']]
    rows = spark.createDataFrame([(i, text) for i, texts in enumerate(same) for text in texts], "i int, text string")
    plain = rows.select("i", J.plain_numbers(F.col("text")).alias("plain")).distinct().collect()
    assert len(plain) == len({r.plain for r in plain}) == len(same)


BIG = "1234567890123456789012345678901234567890123"


def test_numbers_stay_as_written_without_the_field(spark):
    text = '{"enrichment":{"x":1},"a":1e400,"b":[-0.50,' + BIG + '],"c":"1e400 \\\\u0041 \\"2\\"","d":1,"d":{"2":2}, "enrichment" : 3}'
    df = spark.createDataFrame([(text,)], "value string")
    body = df.select(J.body_without(J.decode(F.col("value")), "enrichment", F.col("value"))).first()[0]
    import json
    exact = {"parse_float": str, "parse_int": str}
    expected = json.loads(text, **exact)
    del expected["enrichment"]
    assert json.loads(body, **exact) == expected


def test_encoding_keeps_numbers_beside_a_repeated_name(spark):
    rows = [("t", 0, 1, None, None, '{"a":1,"a":1e400, "b":{"n":' + BIG + ',"n":' + BIG + '}}')]
    df = spark.createDataFrame(rows, feeds.FEED_SCHEMA)
    assert feed_health.encode_report(df).first().json == '{"a":1e400,"b":{"n":' + BIG + "}}"


def test_changes_in_the_last_digit_are_seen(spark):
    from datetime import datetime

    from tidemark.operators import inventory

    def record(offset, number):
        return ("inv", 0, offset, datetime(2026, 3, 2, offset), None, '{"topology":{"HOSTNAME":"h"},"n":' + number + "}")

    rows = [record(1, BIG), record(2, BIG[:-1] + "4"), record(3, BIG[:-1] + "4.0"), record(4, "1e400")]
    changes = inventory.field_changes(spark.createDataFrame(rows, feeds.FEED_SCHEMA))
    assert {r.offset: r.changed for r in changes.collect()} == {2: ["n"], 3: [], 4: ["n"]}
