"""Join hints that depend on a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(rows: DataFrame, most: int = 500_000) -> DataFrame:
    """The (checkpointed) rows, marked for broadcasting if there are at most `most` of them.

    Larger inputs stay an ordinary join side, so results never depend on the hint.
    """
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows
