"""Small document tables with the odd rows that every operator has to take."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, run long, later string, starts string"


@pytest.fixture()
def documents(spark):
    """Makes a documents table from texts, with null columns and columns whose names the operators use themselves."""

    def make(texts, sources=None):
        rows = [(i, text, "en" if i % 3 else None, sources[i] if sources else f"site{i % 2}", None, 1, "x", "y") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
