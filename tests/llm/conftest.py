"""Fixtures for small texts built by the tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture
def make_docs(spark):
    """A table of documents; columns beside id and text have names that operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, row int")

    return make


@pytest.fixture
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
