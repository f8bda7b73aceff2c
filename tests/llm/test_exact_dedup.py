from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS
from wattlake.llm import exact_dedup


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted((i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids)


def decisions(frame):
    return sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in frame.collect())


def weak(text):
    """One hexadecimal digit, so that different texts share a digest."""
    return F.substring(F.sha2(text, 256), 1, 1)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, weak])
def test_equal_texts_form_groups(spark, documents, scratch, digest):
    texts = ODD_TEXTS + ["hot"] * 300 + [f"text {i % 40}" for i in range(90)]
    docs = documents(texts).selectExpr("*", "1 AS digest", "2 AS part", "3 AS place", "4 AS _metadata")
    docs.repartition(5).write.parquet(f"{scratch}/documents.parquet")
    found = exact_dedup.exact_duplicates(spark, f"{scratch}/documents.parquet", digest=digest)
    assert decisions(found) == expected(enumerate(texts))


def test_state_goes_on_with_new_files(spark, documents, scratch):
    table, state = f"{scratch}/documents.parquet", f"{scratch}/state"
    documents(["a", "b", "b"]).write.parquet(table)
    assert decisions(exact_dedup.exact_duplicates(spark, table, state)) == expected(enumerate("abb"))
    documents(["a", "c", "b"], first_id=3).write.mode("append").parquet(table)
    for _ in range(2):  # the second call finds no new file
        assert decisions(exact_dedup.exact_duplicates(spark, table, state)) == expected(enumerate("abbacb"))


def test_shared_and_missing_doc_ids(spark, scratch):
    rows = [(1, "x"), (1, "x"), (None, "x"), (None, "y"), (None, "y"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = exact_dedup.exact_duplicates(spark, f"{scratch}/documents.parquet").collect()
    of_x = [r for r in found if r["group_size"] == 3]
    assert [r["keep_id"] for r in of_x] == [1, 1, 1]
    assert sum(r["kept"] for r in of_x) == 1 and next(r for r in of_x if r["kept"])["doc_id"] == 1
    assert [r["kept"] for r in found if r["group_size"] == 2].count(True) == 1
    assert [r["kept"] for r in found if r["group_size"] == 1] == [True]


def test_empty_table(spark, documents, scratch):
    documents([]).write.parquet(f"{scratch}/documents.parquet")
    assert exact_dedup.exact_duplicates(spark, f"{scratch}/documents.parquet").count() == 0


def test_runs_without_python_on_the_executors(spark, documents, scratch, capsys):
    documents(["a", "a"]).write.parquet(f"{scratch}/documents.parquet")
    exact_dedup.exact_duplicates(spark, f"{scratch}/documents.parquet").explain()
    assert "Python" not in capsys.readouterr().out
