"""Byte-level BPE encoding and decoding as relational queries.

Every Spark task keeps a DuckDB connection with the vocabulary and the merge
table.  Encoding joins token-position rows with the merge table and contracts
each word's leftmost pair of minimum rank, until no word has a pair left;
decoding aggregates the tokens' bytes in order of position.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.tables import Remembered, text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 800_000
WORDS_PER_QUERY = 30_000
# Words with more bytes, such as whole sentences without spaces, contract all
# places of their best pair in one round.
LONG_WORD = 100
# Text taken at a time.  Its words and decoded tokens need many times its size in memory.
TEXT_BYTES = 1 << 20

# One round for each merge.  A row is a token at a byte position of a word.  The
# choice of a word packs the rank of its best pair and that pair's position; the
# token right of it is taken in and stays one round longer with a null id.
CONTRACT_WORDS = """
WITH RECURSIVE tokens(word, pos, id) USING KEY (word, pos) AS (
    SELECT word, pos, id FROM letters
    UNION ALL
    SELECT word, pos, CASE WHEN pos = choice & 4294967295 THEN (choice >> 32)::INTEGER
                           WHEN before = choice & 4294967295 THEN NULL ELSE id END
    FROM (
        SELECT word, pos, id, choice, lag(pos) OVER (PARTITION BY word ORDER BY pos) AS before
        FROM tokens JOIN (
            SELECT word, min((merges.id::BIGINT << 32) | pos) AS choice
            FROM (SELECT word, pos, id, lead(id) OVER (PARTITION BY word ORDER BY pos) AS following
                  FROM tokens WHERE id IS NOT NULL) pairs
            JOIN merges ON merges.pair = (pairs.id::BIGINT << 32) | following
            GROUP BY word
        ) USING (word)
        WHERE id IS NOT NULL
    )
)
SELECT word, id FROM tokens WHERE id IS NOT NULL ORDER BY word, pos
"""

# The same for long words, in one round for each distinct merge: every place of a
# word's best pair is contracted from left to right.  A pair that such a merge
# creates always ranks after it, so the order of merges stays the same.  In a row
# of overlapping places, as in "aaaa", every second one counts.
CONTRACT_LONG_WORDS = """
WITH RECURSIVE tokens(word, pos, id) USING KEY (word, pos) AS (
    SELECT word, pos, id FROM letters
    UNION ALL
    SELECT word, pos, CASE WHEN place % 2 = 1 THEN best
                           WHEN lag(place) OVER (PARTITION BY word ORDER BY pos) % 2 = 1 THEN NULL ELSE id END
    FROM (
        SELECT word, pos, id, best, nth - coalesce(max(CASE WHEN merged IS DISTINCT FROM best THEN nth END)
                                                   OVER (PARTITION BY word ORDER BY pos), 0) AS place
        FROM (
            SELECT word, pos, pairs.id, nth, merges.id AS merged, min(merges.id) OVER (PARTITION BY word) AS best
            FROM (SELECT word, pos, id, lead(id) OVER (PARTITION BY word ORDER BY pos) AS following,
                         row_number() OVER (PARTITION BY word ORDER BY pos) AS nth
                  FROM tokens WHERE id IS NOT NULL) pairs
            LEFT JOIN merges ON merges.pair = (pairs.id::BIGINT << 32) | following
        )
        WHERE best IS NOT NULL
    )
)
SELECT word, id FROM tokens WHERE id IS NOT NULL ORDER BY word, pos
"""

JOIN_BYTES = """
SELECT text, string_agg(piece, '' ORDER BY pos) AS piece
FROM ids JOIN vocabulary USING (id) GROUP BY text
"""


class Codec:
    """The tables of one vocabulary in a DuckDB connection of this process."""

    # A worker drops a broadcast once a task does not use it, and its codec with it.
    _open: WeakKeyDictionary[Broadcast[bytes], Codec] = WeakKeyDictionary()

    def __init__(self, ranks: bytes) -> None:
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        pairs, merged = [], []
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right)
                    merged.append(rank)
        self.bytes_to_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT_PATTERN)
        self.words = Remembered(CACHED_WORDS)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        # Text columns hold bytes as the characters U+0001 to U+0100.
        vocabulary = pa.table({"id": pa.array(list(self.ids.values()), pa.int32()), "piece": [
            "".join(chr(b + 1) for b in token) for token in self.ids]})
        merges = pa.table({"pair": pa.array(pairs, pa.int64()), "id": pa.array(merged, pa.int32())})
        for name, table in (("vocabulary", vocabulary), ("merges", merges)):
            self.db.register("loaded", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM loaded")
            self.db.unregister("loaded")

    @classmethod
    def of(cls, model: Broadcast[bytes]) -> Codec:
        """The codec of this Python worker, with the words it has seen.

        It is kept from task to task, but not for tasks without this vocabulary:
        they need the memory themselves.
        """
        if model not in cls._open:
            cls._open[model] = cls(model.value)
        return cls._open[model]

    def _query(self, sql: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self.db.register(name, table)
        return self.db.sql(sql).to_arrow_table()

    def _learn(self, words: list[str]) -> None:
        """Encode words that were not seen before."""
        coded = [w.encode("utf-8", "surrogatepass") for w in words]
        whole = [self.ids.get(c) for c in coded]
        self.words.known.update((w, np.int32(i).tobytes()) for w, i in zip(words, whole) if i is not None)
        rest = [(w, c) for w, c, i in zip(words, coded, whole) if i is None]
        self._contract(CONTRACT_WORDS, [x for x in rest if len(x[1]) <= LONG_WORD])
        self._contract(CONTRACT_LONG_WORDS, [x for x in rest if len(x[1]) > LONG_WORD])

    def _contract(self, sql: str, words: list[tuple[str, bytes]]) -> None:
        for at in range(0, len(words), WORDS_PER_QUERY):
            some = words[at:at + WORDS_PER_QUERY]
            lengths = np.array([len(c) for _, c in some])
            letters = np.frombuffer(b"".join(c for _, c in some), np.uint8)
            starts = np.cumsum(lengths) - lengths
            found = self._query(sql, letters=pa.table({
                "word": np.repeat(np.arange(len(some), dtype=np.int32), lengths),
                "pos": (np.arange(len(letters)) - np.repeat(starts, lengths)).astype(np.int32),
                "id": self.bytes_to_ids[letters]}))
            ids = np.asarray(found["id"]).astype("<i4").tobytes()
            ends = np.cumsum(np.bincount(np.asarray(found["word"]), minlength=len(some))) * 4
            self.words.known.update((w, ids[a:b]) for (w, _), a, b in zip(some, [0, *ends.tolist()], ends.tolist()))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text."""
        words = [self.split.findall(t) for t in texts]
        self._learn(self.words.missing(set().union(*words)))
        known = self.words.known.__getitem__
        coded = [b"".join(map(known, w)) for w in words]
        offsets = np.cumsum([0] + [len(c) // 4 for c in coded]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(coded), "<i4")))

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The bytes each list of ids stands for."""
        flat = ids.flatten()
        found = self._query(JOIN_BYTES, ids=pa.table({
            "text": pc.list_parent_indices(ids), "pos": np.arange(len(flat), dtype=np.int64),
            "id": flat}))
        result = [b""] * len(ids)
        for text, piece in zip(found["text"].to_pylist(), found["piece"].to_pylist()):
            result[text] = piece.translate(_SHIFT).encode("latin-1")
        return result


_SHIFT = {b + 1: b for b in range(256)}


def _with_codec(rows: DataFrame, ranks: bytes, convert, schema: str) -> DataFrame:
    """Apply ``convert(codec, batch)`` to slices of the rows in Python workers."""
    model = rows.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(model)
        for batch in batches:
            slices = text_slices(batch, size=TEXT_BYTES) if "text" in batch.schema.names else (
                batch.slice(at, 500) for at in range(0, batch.num_rows, 500))
            for part in slices:
                yield convert(codec, part)

    return rows.mapInArrow(run, schema)


def _encoded(codec: Codec, part: pa.RecordBatch) -> pa.RecordBatch:
    ids = codec.encode([t or "" for t in part.column("text").to_pylist()])
    return pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])


def _decoded(codec: Codec, part: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*part.columns, pa.array(codec.decode(part.column("ids")), pa.binary())], ["doc_id", "ids", "text"])


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of every whole text: doc_id and ids.

    ``ranks`` is the content of a tiktoken rank file.  Each match of the split
    pattern is encoded by itself; strings of special tokens are ordinary text.
    Null and empty texts have no ids.  Distinct words are encoded once and
    remembered.  The cost of one unbroken word grows with its length times the number
    of distinct merges in it.
    """
    return _with_codec(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ranks,
                       _encoded, "doc_id long, ids array<int>")


def decode_ids(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, ids and text, the bytes the ids stand for; no ids give no bytes."""
    return _with_codec(tokens.select("doc_id", "ids"), ranks, _decoded,
                       "doc_id long, ids array<int>, text binary")


def encode_and_decode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Both steps in one pass, for checks: doc_id, ids and the text decoded from them."""
    return _with_codec(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ranks,
                       lambda codec, part: _decoded(codec, _encoded(codec, part)),
                       "doc_id long, ids array<int>, text binary")
