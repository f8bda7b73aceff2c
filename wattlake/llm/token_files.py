"""Token ids in compact binary files.

A file holds the ids of consecutive documents.  Fixed-size blocks of ids are
transposed, so that the first bytes (or bits) of all ids in a block stand
together, then the second, and so on; each such plane is compressed with
zstandard.  A chunk index at the end gives the place of every plane, so one
block can be read without the others.

Layout, little-endian: magic ``WLTP``, version, bits per plane (8 or 1), ids
per block, number of ids, number of documents; compressed planes; chunk index
(end of each plane, 64-bit); compressed doc_ids and document ends (64-bit each);
length of the document table and of the chunk index (64-bit each).
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattlake.llm.tables import Remembered, stored, text_slices

MAGIC = b"WLTP"
HEADER = struct.Struct("<4sHHIQQ")
TAIL = struct.Struct("<QQ")
BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 21
CACHED_PIECES = 800_000
JOINED_PIECES = 1000
# Tokens never reach from another character into the white space (by Unicode)
# after it, nor from a letter into ASCII punctuation or digits.  A text can
# therefore be encoded in pieces that are cut there.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{SPACE}]*(?:[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[!-@\\[-`{{-~])|[^{SPACE}]+)|[{SPACE}]+")


def _planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """One row for each byte (or bit) position of the ids."""
    bytes_first = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if plane_bits == 8:
        return np.ascontiguousarray(bytes_first.T)
    bits = np.unpackbits(bytes_first, axis=1, bitorder="little")
    return np.packbits(bits.T, axis=1, bitorder="little")


def _ids(planes: list[bytes], count: int, plane_bits: int) -> np.ndarray:
    rows = np.frombuffer(b"".join(planes), np.uint8).reshape(len(planes), -1)
    if plane_bits == 1:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=count, bitorder="little").T,
                           axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").reshape(-1)


def pack(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray, plane_bits: int = 8,
         block_ids: int = BLOCK_IDS) -> bytes:
    """A file with the given ids; ``ends`` says where each document's ids end."""
    compress = zstandard.ZstdCompressor(level=3).compress
    chunks = [compress(plane.tobytes()) for start in range(0, len(ids), block_ids)
              for plane in _planes(ids[start:start + block_ids], plane_bits)]
    index = (np.cumsum([len(c) for c in chunks]) if chunks else np.zeros(0)).astype("<i8").tobytes()
    table = compress(doc_ids.astype("<i8").tobytes() + ends.astype("<i8").tobytes())
    return b"".join([HEADER.pack(MAGIC, 1, plane_bits, block_ids, len(ids), len(doc_ids)), *chunks,
                     index, table, TAIL.pack(len(table), len(index))])


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_ids, ends and ids of a file."""
    magic, version, plane_bits, block_ids, count, documents = HEADER.unpack_from(data)
    if (magic, version) != (MAGIC, 1):
        raise ValueError("not a token file of version 1")
    table_size, index_size = TAIL.unpack_from(data, len(data) - TAIL.size)
    table_at = len(data) - TAIL.size - table_size
    index = np.frombuffer(data, "<i8", index_size // 8, table_at - index_size) + HEADER.size
    expand = zstandard.ZstdDecompressor().decompress
    per_block = 32 // plane_bits
    places = list(zip([HEADER.size, *index[:-1].tolist()], index.tolist()))
    blocks = [_ids([expand(data[a:b]) for a, b in places[i:i + per_block]],
                   min(block_ids, count - i // per_block * block_ids), plane_bits)
              for i in range(0, len(places), per_block)]
    table = np.frombuffer(expand(data[table_at:table_at + table_size]), "<i8")
    return table[:documents], table[documents:], np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


class PieceEncoder:
    """Encodes texts with a tokenizer file, each distinct piece only once."""

    _open: dict[str, PieceEncoder] = {}

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        # Each character of a byte-level token stands for one byte.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.pieces = Remembered(CACHED_PIECES)

    @classmethod
    def of(cls, tokenizer_json: str) -> PieceEncoder:
        """The encoder of this Python worker, with the pieces it has seen."""
        if tokenizer_json not in cls._open:
            cls._open[tokenizer_json] = cls(tokenizer_json)
        return cls._open[tokenizer_json]

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(found.ids, "<u4")

    def _learn(self, new: list[str]) -> None:
        """Encode pieces.  Those with one space, in front, are encoded many at a
        time, as one text, and told apart by their spaces."""
        words, others = [], []
        for piece in new:
            (words if piece[0] == " " and len(piece) > 1 and not piece[1].isspace() else others).append(piece)
        self.pieces.known.update((p, ids.tobytes()) for p, ids in zip(others, self._ids(others)))
        groups = [words[i:i + JOINED_PIECES] for i in range(0, len(words), JOINED_PIECES)]
        texts = ["".join(g) for g in groups]
        for group, text, ids in zip(groups, texts, self._ids(texts)):
            spaces = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == 32)
            token_starts = np.append(0, np.cumsum(self.token_bytes[ids]))
            data, cuts = ids.tobytes(), (4 * np.searchsorted(token_starts, spaces)).tolist()
            self.pieces.known.update(zip(group, map(data.__getitem__, map(slice, cuts, [*cuts[1:], len(data)]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        pieces = [PIECE.findall(t) for t in texts]
        self._learn(self.pieces.missing(set().union(*pieces)))
        known = self.pieces.known.__getitem__
        return [b"".join(map(known, p)) for p in pieces]


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int = 0, plane_bits: int = 8,
                      file_ids: int = FILE_IDS, name: str = "token-files") -> DataFrame:
    """Encode every text and store the ids as token files in doc_id order.

    ``tokenizer_json`` is the content of a tokenizers file whose tokens never
    reach from a word into the white space after it.  Each document's ids are
    followed by ``end_id``; a null text has only that.  Documents are never cut,
    so a file exceeds ``file_ids`` ids by less than one document.  Returns the
    stored table: part, first_id (ids before the file in its part), n_ids and
    payload, the file's bytes.  Files are rows of a Parquet table, so that
    they are committed like any Spark output, on any storage.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = PieceEncoder.of(model.value), TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        coded: list[bytes] = []

        def close() -> pa.RecordBatch:
            nonlocal before
            ends = np.cumsum([len(c) // 4 for c in coded])
            payload = pack(np.array(doc_ids), ends, np.frombuffer(b"".join(coded), "<u4"), plane_bits)
            row = pa.array([part], pa.int32()), [before], [int(ends[-1])], [payload]
            before += int(ends[-1])
            doc_ids.clear()
            coded.clear()
            return pa.RecordBatch.from_arrays([pa.array(x) for x in row],
                                              ["part", "first_id", "n_ids", "payload"])

        held = 0
        for batch in batches:
            for piece in text_slices(batch):
                texts = [t or "" for t in piece.column("text").to_pylist()]
                for doc_id, ids in zip(piece.column("doc_id").to_pylist(), encoder.encode(texts)):
                    doc_ids.append(doc_id)
                    coded.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= file_ids:
                        yield close()
                        held = 0
        if coded:
            yield close()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(run, "part int, first_id long, n_ids long, payload binary"), name)


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of stored token files, in rows.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids
    (little-endian 32-bit integers), the end id included.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, payload in zip(batch.column("start").to_pylist(), batch.column("payload")):
                doc_ids, ends, ids = unpack(payload.as_py())
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                data = ids.tobytes()
                for at in range(0, len(doc_ids), 1000):
                    some = slice(at, at + 1000)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids[some]), pa.array(base + starts[some]),
                        pa.array((ends - starts)[some]),
                        pa.array([data[4 * a:4 * b] for a, b in zip(starts[some], ends[some])], pa.binary()),
                    ], ["doc_id", "start", "n_tokens", "ids"])

    parts = files.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part, stored so that its small size is known and no payload is shuffled.
    bases = stored(parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("base")),
                   "token-file-bases")
    return (files.join(bases, "part").select((F.col("base") + F.col("first_id")).alias("start"), "payload")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))


def token_digests(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of each document's ids."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
