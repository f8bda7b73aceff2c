import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from wattlake.llm import bpe, token_files
from wattlake.llm.queries import tokenizer_file
from wattlake.llm.tables import Remembered

TEXTS = ODD_TEXTS + ["It's  a   test,\n\n  isn't it? 12,345\tΔx\x1fy\x85z　w", "dont'll 'S 's'", "ab" * 400]


@pytest.mark.parametrize("plane_bits", [8, 1])
def test_files_give_back_what_was_packed(plane_bits):
    draw = np.random.default_rng(1)
    for count in (0, 1, 7, 8, 1000, 5001):
        ids = draw.integers(0, 2 ** 32, count, dtype=np.uint64).astype("<u4")
        ends = np.array([count // 3, count // 3, count])
        data = token_files.pack(np.array([5, 6, -7]), ends, ids, plane_bits, block_ids=1000)
        back = token_files.unpack(data)
        assert [x.tolist() for x in back] == [[5, 6, -7], ends.tolist(), ids.tolist()]
    with pytest.raises(ValueError):
        token_files.unpack(b"x" * 100)


@pytest.mark.parametrize("plane_bits", [8, 1])
def test_token_files_hold_the_library_s_ids(spark, documents, plane_bits):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    reference.encode_special_tokens = True
    docs = documents(TEXTS).selectExpr("*", "1 AS part", "2 AS ids").repartition(3)
    files = token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json").decode(),
                                          plane_bits=plane_bits, file_ids=50)
    assert files.count() > 3
    rows = token_files.token_digests(token_files.read_token_files(files)).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_no_documents_give_no_tokens(spark, documents):
    files = token_files.write_token_files(documents([]), tokenizer_file("byte_bpe_50k.json").decode())
    assert token_files.read_token_files(files).count() == 0
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    assert bpe.decode_ids(bpe.encode_texts(documents([]), ranks), ranks).count() == 0


def test_encoding_equals_tiktoken_and_decodes_to_the_text(spark, documents):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    reference = tiktoken.Encoding("reference", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                  mergeable_ranks=bpe.Codec(ranks).ids)
    docs = documents(TEXTS).selectExpr("*", "1 AS ids")
    rows = bpe.decode_ids(bpe.encode_texts(docs.union(docs), ranks), ranks).collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert row["ids"] == reference.encode_ordinary(text)
        assert row["text"] == text.encode()
    once = bpe.encode_and_decode(docs, ranks).collect()
    assert sorted(once + once) == sorted(rows)


def test_long_unbroken_words():
    codec = bpe.Codec(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding("reference", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                  mergeable_ranks=codec.ids)
    draw = random.Random(7)
    alphabets = ["a", "ab", "=-", "aeinrst", "的一是不了人我在有", "".join(map(chr, range(0x4E00, 0x5200))), "üßéñ"]
    texts = ["".join(draw.choices(letters, k=length)) for letters in alphabets for length in (90, 101, 400, 1501)]
    for text, ids in zip(texts, codec.encode(texts).to_pylist(), strict=True):
        assert ids == reference.encode_ordinary(text)
    # Every token of the vocabulary comes out of merges of lower rank, on which the order of merges rests.
    tokens = [(str(i), token) for token, i in codec.ids.items() if len(token) > 1]
    codec._contract(bpe.CONTRACT_WORDS, tokens)
    assert all(codec.words.known[i] == int(i).to_bytes(4, "little") for i, _ in tokens)


def test_words_are_forgotten_but_not_wrong():
    words = Remembered(3)
    for wanted in ({"a", "b"}, {"a", "c", "d"}, {"a", "e"}, {"b", "a"}):
        new = words.missing(wanted)
        words.known.update((w, w.encode()) for w in new)
        assert wanted <= words.known.keys()
    assert len(words.known) <= 4


def test_workers_free_the_vocabulary_when_they_go_on_to_other_tasks(spark, documents):
    docs = documents(["some text"] * 40)
    bpe.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).collect()

    def codecs_held(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"held": [len(bpe.Codec._open)]})

    assert {r["held"] for r in docs.select("doc_id").mapInArrow(codecs_held, "held long").collect()} == {0}
