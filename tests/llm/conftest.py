import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, or from (text, source) pairs, numbered from 0."""
    def build(texts):
        pairs = [t if isinstance(t, tuple) else (t, "web") for t in texts]
        return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, (t, s) in enumerate(pairs)], SCHEMA)
    return build
