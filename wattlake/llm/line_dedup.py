"""Delete runs of lines that already stand in an earlier document.

Every shortest window of neighbouring lines with ``min_words`` words gets a hash
of its content; windows equal to an earlier one are deleted, and overlapping
windows together cover the whole repeated run.  Each window is also marked by its
smallest line hash.  Equal windows share their mark, so windows whose mark occurs
in one place only are left out before contents are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.tables import stored

MIN_WORDS = 25
# Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def line_windows(text: str, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows of (mark, first line, last line, content hash), one per window of a text.

    For every line there is the shortest window of at least ``min_words`` words
    that starts with it and the shortest that ends with it, so the windows inside
    a run of lines cover the run to both ends.
    """
    lines = text.encode("utf-8", "surrogatepass").split(b"\n")
    counts = np.array([len(x.split()) for x in lines])
    words = np.append(0, np.cumsum(counts))
    if words[-1] < min_words:
        return np.empty((0, 4), np.int64)
    each = np.arange(len(lines))
    ends = np.searchsorted(words, words[:-1] + min_words) - 1
    starts = np.searchsorted(words, words[1:] - min_words, side="right") - 1
    forward = ends < len(lines)
    backward = (starts >= 0) & (ends[starts] != each)
    first = np.concatenate([each[forward], starts[backward]])
    last = np.concatenate([ends[forward], each[backward]])

    # A window's content hash is a difference of running sums, so its cost does
    # not depend on how many lines, such as blank ones, the window spans.
    hashes = np.array([xxhash.xxh64_intdigest(x) for x in lines], dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(hashes * _powers(BASE, len(lines))))
    content = (sums[last + 1] - sums[first]) * _powers(pow(BASE, -1, 1 << 64), len(lines))[first]
    filled = np.append(0, np.cumsum(counts > 0))
    bounds = np.column_stack([filled[first], filled[last + 1]]).ravel()
    mark = np.minimum.reduceat(np.append(hashes[counts > 0], np.uint64(0)), bounds)[::2]
    return np.column_stack([mark.view(np.int64), first, last, content.view(np.int64)])


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of a base, modulo 2**64."""
    return np.cumprod(np.append(np.uint64(1), np.full(n - 1, base, np.uint64)))


def _mark(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, windows = [], []
            for i, text in enumerate(batch.column("text")):
                mine = line_windows(text.as_py(), min_words)
                windows.append(mine)
                rows += [i] * len(mine)
            if rows:
                mark, first, last, content = np.concatenate(windows).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), batch.column("text_key").take(pa.array(rows)),
                     *map(pa.array, (mark, first, last, content))],
                    ["doc_id", "text_key", "mark", "first_line", "last_line", "content"])
    return run


def _order(doc_id: Column) -> Column:
    """The place of a document; those without a doc_id come last."""
    return F.coalesce(doc_id.cast("long"), F.lit((1 << 63) - 1))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Windows of lines that also stand earlier in the corpus.

    Returns doc_id, text_key (a hash of the text), first_line and last_line,
    counted from 0.  Earlier means a smaller doc_id, or a line further up in the
    same document that does not overlap.
    """
    windows = stored(
        docs.where("text IS NOT NULL")
        .select(_order(F.col("doc_id")).alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
        .mapInArrow(_mark(min_words), "doc_id long, text_key long, mark long, first_line long, "
                                      "last_line long, content long"), "line-windows")
    place = F.struct("doc_id", "text_key", "first_line", "last_line")
    # A mark in one place only: no window around it can recur.
    recurring = (windows.groupBy("mark").agg(F.min(place).alias("low"), F.max(place).alias("high"))
                 .where("low <> high").select("mark"))
    origins = (windows.join(recurring, "mark", "left_semi").groupBy("content")
               .agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
               .where("origin <> latest").select("content", "origin"))
    same_text = (F.col("doc_id") == F.col("origin.doc_id")) & (F.col("text_key") == F.col("origin.text_key"))
    return (windows.join(origins, "content")
            .where(~same_text | (F.col("first_line") > F.col("origin.last_line")))
            .select("doc_id", "text_key", "first_line", "last_line"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents without the runs of lines that an earlier document has.

    Returns all columns of ``docs`` with the text cut and, in a last column
    ``removed_lines`` (in place of one of that name), the numbers of the lines
    taken out (null if none).  Every distinct line survives where it first occurs;
    documents without a doc_id come after all others.  Runs below ``min_words`` words stay, as do
    null and empty texts.  A document all of whose lines stand elsewhere keeps
    an empty text.  Rows with the same doc_id and text count as one document.
    """
    before = (Window.partitionBy("doc_id", "text_key").orderBy("first_line", "last_line")
              .rowsBetween(Window.unboundedPreceding, -1))
    # Windows overlap; each adds only the lines that those before it do not reach.
    removed = (repeated_runs(docs, min_words)
               .withColumn("from", F.greatest("first_line", F.max("last_line").over(before) + 1))
               .where("from <= last_line")
               .select("doc_id", "text_key", F.explode(F.sequence("from", "last_line")).alias("line"))
               .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list("line")).alias("lines"))
               .select(F.col("doc_id").alias("its_id"), F.col("text_key").alias("its_key"), "lines"))
    lines = F.split("row.text", "\n", -1)
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("lines", i.cast("long"))), "\n")
    names = [c for c in docs.columns if c != "removed_lines"]
    return (docs.select(F.struct(*[docs[c] for c in names]).alias("row"))
            .join(removed, (_order(F.col("row.doc_id")) == F.col("its_id"))
                  & (F.xxhash64("row.text") == F.col("its_key")), "left")
            .select(*[F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(kept).alias("text")
                      if c == "text" else F.col("row")[c].alias(c) for c in names],
                    F.col("lines").alias("removed_lines")))
