"""Small tables of made-up texts with the oddities that real ones have."""

import pytest
from tests_prose import prose

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, score double, label string, line bigint, vertex bigint"


@pytest.fixture(scope="session")
def make_documents(spark):
    """A documents table from (doc_id, text) pairs, with columns whose names operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "made up", len(t or ""), 0.5, "x", 1, 2) for i, t in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    long_text = prose(1, 6_000)
    copied = prose(2, 120)
    return [
        (1, copied),
        (2, copied),
        (3, prose(3, 40) + " " + copied[:600]),
        (4, None),
        (5, ""),
        (6, "   \n \t"),
        (7, long_text),
        (8, long_text.replace(" ", "\n", 300)),
        (9, "word"),
        (10, "the the the the the the the the the the " * 30),
        (11, prose(4, 80)),
        (11, prose(4, 80)),
        (None, copied),
        (12, "Ünïcode 日本語   text\r\nwith 😀 signs & tabs\tand more"),
    ]


@pytest.fixture(scope="session")
def odd_documents(make_documents, odd_rows):
    return make_documents(odd_rows).persist()


@pytest.fixture(scope="session")
def no_documents(make_documents):
    return make_documents([])
