"""Small documents that the tests build, odd ones included, and a tokenizer of a few words."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

LONG = "all work and no play makes jack a dull boy " * 20_000
ODD = [
    (1, None, "web", "x"),
    (2, "", "web", "x"),
    (3, " \t\n ", None, "x"),
    (4, "One", "", "x"),
    (5, LONG, "web", "x"),
    (6, "ünï 𝒳   cödé ~ \x00 9", "book", None),
    (7, "the same text in several rows of the table", "book", "x"),
    (7, "the same text in several rows of the table", "book", "x"),
    (8, "the same text in several rows of the table", "web", "x"),
]
# rows that no doc_id tells apart
KEYLESS = [
    (None, "a text without an id", "web", "x"),
    (None, "another text without an id, of other words", "web", "x"),
    (7, "another text under an id that exists", "web", "x"),
]
# names that the operators use for columns of their own
CLASHING = "doc_id long, text string, source string, kind string, row string, size string, score string, vertex string, bucket string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame([(*row, "a", "b", "c", "d", "e") for row in ODD], CLASHING)


@pytest.fixture(scope="session")
def keyless_docs(spark, odd_docs):
    return odd_docs.unionByName(spark.createDataFrame([(*row, "a", "b", "c", "d", "e") for row in KEYLESS], CLASHING))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Words of a fixed list, split at white space."""
    words = {"<unk>": 0, "a": 1, "</s>": 2, "dull": 3, "boy": 4, "the": 5, "same": 6, "text": 7}
    made = Tokenizer(models.WordLevel(words, unk_token="<unk>"))
    made.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    return made
