"""A stable split of documents into training and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the one document in `folds` that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0
