"""Small corpora with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

LONG = "Ein sehr langer Satz, he said: 12345 times. " * 3000

# Made-up texts: empty, blank, very long, repeated, without white space, outside the Latin script, control characters.
ODD_TEXTS = [
    None, "", "   ", "\n\n", LONG, LONG, "a" * 20000, "it's they'RE  two  spaces \n tab\there", "naïve Ǆ ﬁ café",
    "ΟΔΟΣ ΣΑΣ", "汉字 テスト ẛ̣", "x\x1cy\x1fz", " nb sp\u0085ace", "🙂🙂 emoji 👩‍👩‍👧",
    "<|endoftext|> </w>",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """One row per odd text, with extra columns named like results."""
    rows = [(i, t, "en", 1, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, length int, ids string")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")
