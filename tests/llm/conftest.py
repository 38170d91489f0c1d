"""Small tables made up for these tests."""

from __future__ import annotations

import pytest

ODD = [None, "", "   \n\t", "word", "a b c d", "Ünïcode ß é 漢字 😀", "!!! ### 123"]


@pytest.fixture
def table(spark):
    """A DataFrame of (doc_id, text) with a column whose name clashes with an operator's."""

    def make(texts, start=0):
        rows = [(start + i, t, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, key string")

    return make
