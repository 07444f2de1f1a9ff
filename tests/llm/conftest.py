import os

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from texts, or from (doc_id, text) rows."""

    def make(rows, extra=()):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        df = spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
        return df.selectExpr("*", *extra)

    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
