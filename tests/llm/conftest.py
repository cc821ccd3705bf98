"""Small tables that every operator has to cope with."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, size int, ids string, kept string, band int, gone string"
PROSE = "the river rose above the old stone bridge and nobody in the village slept that night because of the noise"


def document(doc_id, text, lang="en", source="a"):
    """A row with further columns whose names the operators use themselves."""
    return (doc_id, text, lang, source, None, 1, "x", "y", 2, "z")


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [
        document(1, PROSE), document(2, None), document(3, ""), document(4, PROSE), document(4, PROSE),
        document(5, "word " * 30_000), document(6, " \n\t\n "), document(7, "ein\nkurzer\nText", None, None),
        document(8, PROSE + "\n" + "another line that is long enough to count\n" * 3, "de"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")
