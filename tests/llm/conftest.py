from __future__ import annotations

import pytest

#: Texts with nulls, nothing, only blanks, repeats, ties and one very long text.
ODD_TEXTS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, "ONE two"), (6, "a b c d e f g h"), (7, "a b c d e f g h"),
    (8, "a b c d e f g h i"), (9, "é Ü ß 日本 😀 ▁ x"), (10, "word " * 30_000), (11, "x" * 5_000),
]


@pytest.fixture()
def odd_docs(spark):
    """Documents made up for the tests, with a null source and an extra column whose name others use too."""
    rows = [(i, text, None if i % 3 else "src", "en" if i % 2 else None, i) for i, text in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, key long")


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.where("false")
