import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size int, copies int, score double, keep_id long, _id long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source), with further columns whose names operators use too."""
    def make(rows):
        return spark.createDataFrame([(r[0], r[1], "en", r[2] if len(r) > 2 else "a", 0, 7, 7, 7.0, 7, 7) for r in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null and repeated ids and texts, empty and blank texts, a long one, and a null source."""
    return make_docs([
        (1, "one two three four five six"), (2, "one two three four five six", None), (3, None), (4, ""), (5, " \n\t "),
        (6, "word " * 30_000), (None, "no id here"), (None, None), (8, "ÄÖ ünï ✓ 字"), (8, "ÄÖ ünï ✓ 字"), (9, "x" * 50_000, None)])
