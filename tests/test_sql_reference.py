import os

import duckdb
import pandas as pd
import pytest

from tidemark.operators import sql
from tidemark.plans import queries

TABLES = ("inventory_feed", "alarm_feed", "metric_feed", "tail_marks")


def _duck(folder, text):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(text).df()


def _norm(df: pd.DataFrame) -> list[tuple]:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c], utc=True).dt.tz_convert(None)
    out = out.astype(object).where(out.notna(), None)
    return sorted(map(tuple, out.itertuples(index=False)), key=repr)


@pytest.mark.parametrize("name", sql.NAMES)
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_query_equals_reference_sql(spark, request, where, name):
    folder = request.getfixturevalue(where)
    got = getattr(queries, name)(spark, folder).toPandas()
    exp = _duck(folder, sql.load(name))[list(got.columns)]
    assert _norm(got) == _norm(exp)
