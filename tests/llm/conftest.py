from __future__ import annotations

import os

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, copies long, print string, row string"


@pytest.fixture()
def documents(spark):
    """Documents of (id, text) or (id, text, source), with extra columns whose names the operators use too."""

    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", 0, 7, "x", "y") for r in rows]
        return spark.createDataFrame(full, DOCUMENT)

    return build


@pytest.fixture()
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
