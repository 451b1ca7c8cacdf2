"""Shared fixtures for trained models and edge-case documents."""

import pytest

from straintrace.llm import corpus
from tests.llm.texts import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def tagger(spark):
    return corpus.train_pii_tagger(spark)


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a `doc_id, text` DataFrame from texts, with ids starting at 0."""
    return lambda texts: table(enumerate(texts), "doc_id long, text string").coalesce(2)


@pytest.fixture(scope="session")
def odd_documents(table):
    """Return the edge-case texts plus a duplicate row, a duplicate id and rows with nulls in other columns."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [rows[5], (5, "same id, other words", "en", "web", 20)]
    rows += [(None, "a text without an id", None, None, None), (None,) * 5]
    return table(rows, DOCUMENT_SCHEMA).coalesce(2)
