import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def docs(spark):
    """A table of documents from (doc_id, text) pairs, with columns whose names operators might use themselves."""

    def make(*rows):
        values = [(i, t, None, None, None if t is None else len(t), 1, 2, "x") for i, t in rows]
        return spark.createDataFrame(values, DOCS + ", shard int, key int, tokens string")

    return make
