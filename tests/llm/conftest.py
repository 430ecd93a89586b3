import pytest

SCHEMA = "doc_id long, text string, lang string, source string, id string, row long, key string, size int, digest string"

LONG = " ".join(f"w{k % 9973}x{k // 7}" for k in range(40_000))
SENTENCE = "the quick brown fox jumps over the lazy dog while seven wizards brew a potion "

#: Made up for the tests: nulls, empty and very long texts, ties, repeated rows.
TEXTS = [
    (1, SENTENCE * 4, "en", "a"),
    (2, SENTENCE * 4, "en", "a"),
    (3, SENTENCE.replace(" ", "\n\t") * 4, "en", None),
    (4, None, None, "b"),
    (5, "", "en", "b"),
    (6, " \t\n ", "fr", "b"),
    (7, LONG, "en", "a"),
    (7, LONG, "en", "a"),
    (8, "---- 1234 ----", None, None),
    (9, "Señor Ørsted schläft über Straßen 東京", "de", "c"),
    (None, "no id here", "en", "c"),
    (10, "aaaaaaaaaa" * 60, "en", "c"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd rows, and extra columns named like those that the operators use inside."""
    return spark.createDataFrame([(*t, "x", 0, "k", 1, "d") for t in TEXTS], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
