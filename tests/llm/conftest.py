import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string"


@pytest.fixture()
def documents(spark):
    """Documents from (id, text) pairs, with columns that the operators don't need, some
    of them named like their own."""

    def make(rows):
        frame = spark.createDataFrame([(i, t, None, "s") for i, t in rows], DOCUMENTS)
        return frame.selectExpr("*", "1 AS n_words", "'x' AS spans", "2 AS component_id", "'y' AS lang_pred", "3 AS size_")

    return make


# Texts invented for the tests: empty, blank, very long, repeated and mixed scripts.
ODD_TEXTS = [None, "", " \t\n", "one", "one", "é ü 漢字   x", "word " * 30_000, "a b c d e f g h i j k l m n o p", "...", "\x0b\x0cz"]


@pytest.fixture()
def odd_texts():
    return ODD_TEXTS
