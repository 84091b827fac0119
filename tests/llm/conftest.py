import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Made up for these tests: plain sentences, and texts that are odd in one way each.
PLAIN = "the quick brown fox jumps over the lazy dog near the quiet river bank while seven grey geese fly south"
LONG = " ".join(f"word{i}" for i in range(4000))


def rows():
    texts = [PLAIN, PLAIN, None, "", " \t\n", LONG, LONG + " more", "x" * 30_000, "ab " * 400, "é ß ñ º\n\nÜber  zwei", "\x00nul \x1c sep"]
    return [(i, t, "en" if i % 2 else None, None, None) for i, t in enumerate(texts)] + [(1, PLAIN, "en", "s", 3), (None, PLAIN + " again", None, None, 1)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def make_docs(spark):
    return lambda texts: spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
