import pytest


@pytest.fixture
def texts(spark):
    """Documents from (doc_id, text) pairs, with columns whose names clash with those operators add."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "s", None, 7, -1) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long, score long, slot long")
    return make
