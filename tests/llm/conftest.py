import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from tidemark.session import checkpoint_root


@pytest.fixture(scope="session", autouse=True)
def lineage_folder(spark):
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with odd rows: null, empty, blank, one word, repeats and one long text."""

    def make(texts, **extra):
        names = list(extra)
        rows = [(n, text, *(extra[k][n] for k in names)) for n, text in enumerate(texts)]
        return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{k} string" for k in names)]))

    return make
