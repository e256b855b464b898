import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows made up for the tests: nulls, empty, repeated and long texts, and columns whose names clash with results."""
    texts = [
        (1, "The quick brown fox jumps over the lazy dog."),
        (2, "The quick brown fox jumps over the lazy dog."),
        (2, "The quick brown fox jumps over the lazy dog."),
        (3, ""),
        (4, None),
        (None, "no id here"),
        (5, "word " * 30_000),
        (6, "x" * 20_000),
        (7, "  two  spaces \t tab\n\n new line   wide <|endoftext|> 12² 日本語 don't"),
    ]
    rows = [(i, t, "id", 0, "digest", 1.0) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n_tokens int, digest string, score double")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")
