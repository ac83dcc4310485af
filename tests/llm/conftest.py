"""Small tables for the text operators."""

from __future__ import annotations

import random

import pytest

# Made up for the tests: two kinds of prose that are easy to tell apart, and awkward texts.
ENGLISH = "the quick brown fox jumps over the lazy dog while seven wise owls watch from the old oak tree near the river"
GERMAN = "der schnelle braune fuchs springt über den faulen hund während sieben weise eulen vom alten baum am fluss zusehen"
ODD_TEXTS = [None, "", " \t\n ", "x", "a b c", "é", "word " * 3000, "ß" * 5000, "\n\n\n", "same line\nsame line\nother"]


def varied(words: str, n: int, size: int = 40) -> str:
    """Some of the words in an order that depends on ``n``."""
    return " ".join(random.Random(n).choices(words.split(), k=size))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Awkward texts with a repeated row and a NULL key."""
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(3, "x"), (None, "no key here")]
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")
