"""Helpers the operators share: stored intermediates, text slices, remembered words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattlake.session import fresh_folder

SLICE_BYTES = 2 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation, and the
    planner knows the size of what it reads.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each.

    A row is never cut, so one longer text forms a slice of its own.
    """
    texts = batch.column(batch.schema.get_field_index(column))
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    if not len(sizes):
        return
    piece = (np.cumsum(sizes) - sizes) // size
    cuts = np.flatnonzero(np.diff(piece)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
        yield batch.slice(start, end - start)


class Remembered:
    """Results for words a worker has met, within a bounded number of them.

    They are kept in two halves.  When the newer one is full, it becomes the
    older one, and words of the older one that nobody asked for are forgotten.
    """

    def __init__(self, limit: int) -> None:
        self.limit = limit
        self.known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def missing(self, wanted: set[str]) -> list[str]:
        """The wanted words without a result; ``known`` has all others."""
        if len(self.known) > self.limit // 2:
            self._older, self.known = self.known, {}
        # With the dictionary itself, not its keys, only the wanted words are looked up.
        new = wanted.difference(self.known)
        lost = new.difference(self._older)
        self.known.update((word, self._older[word]) for word in new - lost)
        return list(lost)
