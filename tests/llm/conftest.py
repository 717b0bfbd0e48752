"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "the an ing er on re ti es or st en at ed nd ha".split()


def prose(seed: int, words: int = 120) -> str:
    """Invented sentences, the same for the same seed."""
    r = random.Random(seed)
    out = ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) + r.choice(["", "", "", "", ",", "."]) for _ in range(words)]
    return " ".join(out)


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    """Null, empty, blank, tiny, repeated, very long and non-ASCII texts."""
    return [(0, prose(0)), (1, prose(0)), (2, None), (3, ""), (4, " \n\t "), (5, "x"), (6, prose(6, 40_000)),
            (7, "Übung Ünder 漢字 😀   ſ K " * 5), (8, prose(8) + " " + prose(9)), (9, "a" * 100_000)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Those texts with more columns, some with names that the operators use themselves."""
    rows = [(i, t, "en", None, "mine", 1) for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, found string, n int")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
