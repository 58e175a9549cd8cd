import pytest

ODD = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, tokens string, ids string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls, blanks, copies, repeated rows, a long text, and columns named like the operators' own."""
    prose = "The quick brown fox jumps over the lazy dog near the quiet river bank. " * 3
    rows = [
        (1, prose, "en", "a"),
        (2, prose, "en", "a"),
        (2, prose, "en", "a"),
        (3, None, None, None),
        (4, "", "en", "b"),
        (5, " \n\t ", None, "b"),
        (None, "lonely text without an id", "en", None),
        (6, "été çà et là ☃ 123 　 don't  stop\r\n", "fr", "b"),
        (7, "word " * 30_000, "en", "c"),
        (8, "x" * 3_000, "en", "c"),
    ]
    return spark.createDataFrame([(*r, len(r[1] or ""), "k", "t", "i") for r in rows], ODD)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
