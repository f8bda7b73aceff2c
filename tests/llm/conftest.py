import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts, or from (text, lang, source) rows."""
    def build(rows, first_id=0):
        full = [(r, None, None) if r is None or isinstance(r, str) else r for r in rows]
        return spark.createDataFrame(
            [(i, t, lang, source, None if t is None else len(t))
             for i, (t, lang, source) in enumerate(full, first_id)], SCHEMA)
    return build


# Made up for the tests: texts that operators must take without failing.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "a", "...", "42", "naïve 北京 \x00\x1c x", "  two  spaces \t tabs ",
             "<|endoftext|>", "word " * 30_000, "z" * 1500, "Ωmega and　wide spaces"]
