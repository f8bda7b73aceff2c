import random

from tests.llm.conftest import ODD_TEXTS
from wattlake.llm import line_dedup


def slow_removal(texts, min_words):
    """Lines to delete: those in any run of at least ``min_words`` words that
    also stands earlier, found by looking at all runs of all texts."""
    first, removed = {}, {}
    for doc, text in enumerate(texts):
        lines = (text or "").split("\n")
        for start in range(len(lines)):
            words = 0
            for end in range(start, len(lines)):
                words += len(lines[end].split())
                if words < min_words:
                    continue
                where = first.setdefault(tuple(lines[start:end + 1]), (doc, end))
                if where[0] != doc or start > where[1]:
                    removed.setdefault(doc, set()).update(range(start, end + 1))
    return removed


def test_equals_brute_force(spark, documents):
    draw = random.Random(4)
    lines = [" ".join(draw.choices("abcdefgh", k=draw.randrange(0, 14))) for _ in range(120)]
    texts = []
    for _ in range(150):
        text = draw.choices(lines, k=draw.randrange(1, 10))
        if texts and draw.random() < 0.6:
            other = draw.choice(texts).split("\n")
            start = draw.randrange(len(other))
            text[1:1] = other[start:start + draw.randrange(1, 8)]
        texts.append("\n".join(text))
    texts += ["x y z\n" * 40, lines[0], texts[0]]
    removed = slow_removal(texts, 25)
    assert len(removed) > 15
    for row in line_dedup.drop_repeated_lines(documents(texts)).collect():
        gone = removed.get(row["doc_id"], set())
        assert set(row["removed_lines"] or []) == gone
        kept = [x for i, x in enumerate(texts[row["doc_id"]].split("\n")) if i not in gone]
        assert row["text"] == "\n".join(kept)


def test_long_passages_go_and_short_lines_stay(spark, documents):
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [f"one\n{passage}\nlicence", f"two\n{passage}\nlicence", f"three\nlicence"]
    rows = line_dedup.drop_repeated_lines(documents(texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [texts[0], "two", texts[2]]


def test_nothing_is_left_of_a_copy(spark, documents):
    def line(name, words):
        return " ".join(f"{name}{i}" for i in range(words))

    texts = ["\n".join([line("a", 45), line("b", 5), line("c", 84), line("d", 6)]),
             "\n".join(["", line("e", 3), "", line("f", 30), "", line("g", 2), "", ""]),
             "\n".join(line(name, 9) for name in "hijk")]
    rows = line_dedup.drop_repeated_lines(documents(texts + texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == texts + [""] * 3


def test_long_stretches_of_blank_lines(spark, documents):
    text = "word " * 30 + "\n" * 5_000 + "other " * 30
    rows = line_dedup.drop_repeated_lines(documents([text, text])).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [text, ""]
    assert rows[1]["removed_lines"] == list(range(5_001))


def test_odd_rows_and_an_empty_table(spark, documents):
    docs = documents(ODD_TEXTS).selectExpr("*", "1 AS lines", "2 AS its_id", "3 AS text_key")
    rows = line_dedup.drop_repeated_lines(docs.union(docs)).collect()
    assert len(rows) == 2 * len(ODD_TEXTS)
    assert all(r["text"] == ODD_TEXTS[r["doc_id"]] and r["its_id"] == 2 for r in rows)
    assert line_dedup.drop_repeated_lines(documents([])).count() == 0
