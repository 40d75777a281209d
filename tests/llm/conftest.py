"""Small tables for the tests of the training-data operators; all texts are made up."""

from __future__ import annotations

import os

import pytest

DATA_DIR = os.environ["TEST_DATA_DIR"]
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table from (doc_id, text) pairs."""
    def make(rows):
        full = [(i, text, "en", f"s{(i or 0) % 3}", len(text or "")) for i, text in rows]
        return spark.createDataFrame(full, DOCUMENT)
    return make


def by_id(df):
    """The rows of a result by their first column, which has no repeats."""
    rows = df.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found
