"""Helpers for the corpus tests: small tables of invented texts."""

from __future__ import annotations

import pytest

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Builds a documents table from texts, or from (id, text) pairs."""

    def make(texts, partitions: int = 3):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, "en", "made up", len(t or "")) for i, t in pairs]
        return spark.createDataFrame(rows, DOCUMENT_COLUMNS).repartition(partitions)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Texts that trip careless code: none, empty, blank, very long, repeated, unusual letters."""
    return [
        None, "", " \t\n\x0b\f\r ", "one", "a b c d", "Ünï çödé ſ K İ   x y", "z" * 20_000, "ab " * 30_000,
        "same text here " * 20, "same text here " * 20, "\x00\x1f\x7f", "漢字かな交じり文 " * 40, "🙂👩‍👩‍👧 emoji",
    ]
