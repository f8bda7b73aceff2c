from collections import Counter

import corpus_pipeline
from tests.llm.conftest import SCHEMA
from wattlake.llm import bpe
from wattlake.llm.queries import tokenizer_file


def test_the_corpus_holds_the_token_ids(spark, documents):
    texts = ["A first text.", "naïve 北京", "", "two\nlines"]
    corpus = corpus_pipeline.encode_tokens(spark, documents(texts), "")
    decoded = bpe.decode_ids(corpus.select("doc_id", "ids"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    assert {r["doc_id"]: bytes(r["text"]).decode() for r in decoded.collect()} == dict(enumerate(texts))
    assert all(r["n_tokens"] == len(r["ids"]) for r in corpus.collect())


def test_missing_and_shared_doc_ids_lose_no_text(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("oak", "elm", "fir", "ash", "yew")]
    ids = [None, None, 7, 7, 8]
    rows = [(i, t, "en", "web", len(t)) for i, t in zip(ids, texts)]
    # Later and nameless copies, a repeated row and a text without letters.
    more = [(9, texts[2], "en", "web", 1), (None, texts[4], "en", "web", 1), rows[0], rows[3], (8, "...", None, "web", 3)]
    docs = spark.createDataFrame(rows + more, SCHEMA)

    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert Counter(r["text"] for r in known.collect()) == Counter(r[1] for r in rows + more[:4])
    single = corpus_pipeline.keep_one_of_each_group(spark, known, "")
    assert Counter((r["doc_id"], r["text"]) for r in single.collect()) == Counter(zip(ids, texts))
    mixed = corpus_pipeline.mix_sources(spark, single, "")
    assert Counter((r["doc_id"], r["text"]) for r in mixed.collect()) == Counter(zip(ids, texts))


CLASHING = ["key", "rest", "removed_lines", "row_key", "row", "copies", "words", "from", "its", "copy", "drawn", "size",
            "ids", "score", "first", "component_id", "languages", "lang_pred"]


def test_columns_of_any_name_pass_through_all_stages(spark):
    passage = "\n".join(" ".join(f"shared{i}{j}" for j in range(9)) for i in range(6))
    texts = [f"{name} opens this text\n{passage}\nand {name} ends it" for name in ("oak", "elm")] + ["..."]
    ids = [None, 3, 5]  # the copy without a doc_id comes last
    rows = [(i, t, "en", "web", len(t), *[f"{c} of {t[:3]}" for c in CLASHING]) for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", `{c}` string" for c in CLASHING))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
        docs = kept
    found = {r["doc_id"]: r for r in docs.collect()}
    assert {i: r["text"] for i, r in found.items()} == {3: texts[1], None: "oak opens this text\nand oak ends it"}
    assert all(found[i][c] == f"{c} of {t[:3]}" for i, t in zip(ids[:2], texts) for c in CLASHING)
    assert corpus_pipeline.encode_tokens(spark, docs, "").count() == 2


def test_the_whole_pipeline_runs_on_a_data_folder(spark, documents, scratch):
    texts = [" ".join(f"{w}{i}" for i in range(60)) for w in ("ash", "yew", "fir")]
    documents([(t, "en", "web") for t in [*texts, texts[0], None, "--"]]).write.parquet(f"{scratch}/documents.parquet")
    # The copy has no lines of its own left.
    assert sorted((r["doc_id"], r["n_tokens"] > 0) for r in corpus_pipeline.run(spark, scratch).collect()) == [
        (0, True), (1, True), (2, True), (3, False)]
