"""Keys that tell rows of a table apart, whatever its columns are called and hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_folder


def unused_name(rows: DataFrame, name: str) -> str:
    """The name, with as many underscores as it takes to be no column of the table."""
    taken = {c.lower() for c in rows.columns}
    while name in taken:
        name += "_"
    return name


def numbered(rows: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a column that no two of them share, and its name.

    They are written under the checkpoint folder, so every later read sees the same numbers.
    """
    key = unused_name(rows, "row_key")
    path = run_folder(rows.sparkSession, "rows")
    rows.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path), key


def content_key(*columns: Column) -> Column:
    """A 128-bit digest of values, nulls included. Only rows that are equal in them share it."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.unhex(F.md5(F.concat(*parts)))
