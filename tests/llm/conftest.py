"""Helpers for the corpus operators' tests: small tables of made-up texts."""

from __future__ import annotations

import pytest

#: Odd texts that every operator must take: null, empty, blank, tied, unusual and very long ones.
ODD_TEXTS = [None, "", " \t\n", "one", "one", "Two words", "naïve   ünïcode Σ", "a" * 3000, "x y " * 20000]

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """A function from texts to a documents table; ids count from 0 and other columns are null."""

    def make(texts, extra=""):
        rows = [(i, t, None, None, None, *["clash"] * bool(extra)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS + (f", {extra} string" if extra else ""))

    return make
