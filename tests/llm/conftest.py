"""Small document tables for the corpus jobs."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """A maker of invented word sequences."""
    def make(seed: int, n: int, vocabulary: int = 400) -> list[str]:
        r = random.Random(seed)
        return [f"w{r.randrange(vocabulary)}" for _ in range(n)]
    return make


@pytest.fixture(scope="session")
def documents_of(spark):
    """Documents from (doc_id, text) or (doc_id, text, lang, source) rows, dealt over three partitions."""
    def make(rows):
        rows = [(i, t, *(rest or ("en", "s"))) for i, t, *rest in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    return make
