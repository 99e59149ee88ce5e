"""Rows made up for the tests of the corpus operators, odd ones included."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone light garden window morning paper silver little market yellow bridge winter letter summer forest".split()


def prose(seed: int, words: int = 60) -> str:
    """Made-up text."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40) or "") for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with nulls, repeats, empty and long texts, and columns named like those that operators add."""
    texts = [None, "", " \n ", "one", "...", prose(1), prose(1), prose(2, 30_000), "é ß 漢字", prose(3)]
    rows = [(i, t, "en", "src", i, "mine", True) for i, t in enumerate(texts)]
    rows += [rows[5], (None, prose(4), None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key string, kept boolean")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
