"""Helpers of the corpus tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def corpus_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_corpus_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


# Texts invented for the tests: missing, empty, blank, repeated, very long, and with unusual white space.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "a b c a b c a b c", "Same line\nsame LINE \n\nother", "Same line\nsame LINE \n\nother",
    "tab\tand\x0bvertical\x0c\r\n end", "\x85not a space here", "é É ß 🙂 é", "word " * 30_000,
    "The MIT License and the gnu-general public\nlicense", "## $$ %% | <b>", "x\n" * 50,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts, each twice, with NULL sources and columns named like those that operators make."""
    rows = [
        (i, text, ["de", None, "en"][i % 3], ["s1", "s2", None, "s3"][i % 4], i, "x", [i])
        for i, text in enumerate(ODD_TEXTS * 2)
    ]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, size long, node string, key array<int>"
    ).repartition(3)
