"""Small tables and a folder for intermediate ones."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs(spark):
    """Makes a documents table from texts; ids count from 0."""
    def make(*texts):
        rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)
    return make
