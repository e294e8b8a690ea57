import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, id long, component int"


@pytest.fixture
def make_docs(spark):
    """Documents from (id, text) pairs, with extra columns whose names the operators use themselves."""

    def make(rows):
        return spark.createDataFrame(
            [(i, t, "en", "src1" if i is None or i % 2 else "src2", len(t or ""), "x", 7, 1) for i, t in rows], DOC_SCHEMA)

    return make
