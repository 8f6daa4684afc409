"""Rows that the corpus tests share."""

from __future__ import annotations

import os
import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def invented(seed: int, n: int) -> str:
    """A made-up text of ``n`` words."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choice(["ka", "lo", "mi", "ter", "su"]) for _ in range(chance.randint(1, 4))) for _ in range(n))


@pytest.fixture
def odd_docs(spark):
    """Nulls in every column, empty texts, ties, repeated rows and one long text; all made up for the tests."""
    texts = [None, "", " \n\t ", "a", invented(1, 200), invented(1, 200), invented(2, 3000), "ÉÀ ß😀 " * 30, invented(3, 60) + "\n" + invented(4, 60)]
    rows = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)]
    rows += [rows[4], (4, invented(5, 30), None, None, None), (None, invented(6, 30), None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)
