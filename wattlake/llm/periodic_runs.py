"""Find stretches of words that repeat with a fixed period, such as stuck text.

Words are taken in as if appended one after the other.  For every power of two
B, each completed block of B words waits as a catcher for its copy: a new word
completes a suffix of B words, which is compared with the one block that starts
at an earlier multiple of B and lies B to 2B - 1 words further back.  Equal ones
reveal a square, two equal halves side by side; neighbouring squares of one
period merge into a run, whose ends are then fixed by comparing ever shorter
pieces.  So n words cost about n log n comparisons, made for many texts at once.

Pieces are compared by 64-bit hashes of their words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattlake.llm.tables import text_slices

MIN_REPEATS = 4
MIN_WORDS = 6
RESULT = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _merged(caught: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word (exclusive) and period of each chain of caught blocks.

    ``caught[i, j]`` tells that block i has a copy ``block + j`` words on.  Only
    chains of two blocks or more are long enough to matter.
    """
    offset, first = np.nonzero((caught[:-1] & caught[1:]).T)
    new = np.ones(len(first), bool)
    new[1:] = (np.diff(offset) != 0) | (np.diff(first) != 1)
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(first))[:len(starts)] - 1
    return first[starts] * block, (first[ends] + 2) * block, offset[starts] + block


def find_runs(words: np.ndarray, sizes: np.ndarray, min_repeats: int = MIN_REPEATS,
              min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows of (start, length, period) of all runs in several texts.

    ``words`` holds the word numbers of the texts one after the other, longest
    text first, each followed by a number that occurs nowhere else; ``sizes`` has
    the texts' words without it.  ``start`` counts from the start of ``words``.
    """
    if min_repeats < 4:
        raise ValueError("runs of fewer than four periods may hold no two whole blocks")
    ends = np.cumsum(sizes + 1)
    # hashes[i][x] stands for the 2**i words from x on.
    hashes, found, block = [_mixed(words.astype(np.uint64), np.uint64(0))], [np.empty((0, 3), np.int64)], 1
    # Texts too short for a run of a period need no look at it.
    while long := np.searchsorted(-sizes, -min_repeats * block, side="right"):
        if block > 1:
            halves = hashes[-1][:ends[long - 1]]
            hashes.append(_mixed(halves[:-(block // 2)], halves[block // 2:]))
        here = hashes[-1][:ends[long - 1]]
        rows = np.append(here, np.zeros(-len(here) % block, np.uint64)).reshape(-1, block)
        left, right, period = _merged(rows[1:] == rows[:-1, :1], block)
        for level in reversed(range(len(hashes) - 1)):
            piece, size = hashes[level], 1 << level
            back = np.maximum(left - size, 0)
            left = np.where((left >= size) & (piece[back] == piece[back + period]), back, left)
            ahead = np.minimum(right + period, len(piece) - 1)
            more = (right + period < len(piece)) & (piece[ahead - period] == piece[ahead])
            right = np.where(more, right + size, right)
        length = right - left + period
        keep = (length >= min_repeats * period) & (length >= min_words)
        found.append(np.column_stack([left, length, period])[keep])
        block *= 2
    runs = np.concatenate(found)
    # A stretch is also found with multiples of its period; the least one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    return runs[first]


def _collapse(min_repeats: int, min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                # The white space that bytes.split() takes is that of ASCII.
                texts = [(text or b"").split() for text in part.column("text").to_pylist()]
                order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
                number = defaultdict(count(len(texts)).__next__)
                sizes = np.array([len(texts[i]) for i in order], np.int64)
                words = np.concatenate([np.append(np.fromiter(map(number.__getitem__, texts[i]), np.int64, len(texts[i])), i)
                                        for i in order])
                runs = find_runs(words, sizes, min_repeats, min_words)

                starts = np.cumsum(sizes + 1) - sizes - 1
                place = np.searchsorted(starts, runs[:, 0], side="right") - 1
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
                np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(depth) == 0
                for p in np.unique(place):
                    texts[order[p]] = compress(texts[order[p]], kept[starts[p]:].tolist()[:sizes[p]])

                owner = np.array(order, np.int64)[place]
                by_text = np.argsort(owner, kind="stable")
                runs[:, 0] -= starts[place]
                fields = [pa.array(column) for column in runs[by_text].T]
                bounds = np.searchsorted(owner[by_text], np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                             pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                    pa.array(map(b" ".join, texts), pa.binary()).cast(pa.string(), safe=False),
                ], ["doc_id", "runs", "collapsed"])
    return run


def collapse_runs(docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> DataFrame:
    """Periodic runs of every text, and the text with each run cut to one period.

    A run is a longest stretch of words in which words ``period`` apart are
    equal, ``period`` being the least such number; it counts from ``min_words``
    words and ``min_repeats`` (at least 4) periods on.  Words are what ASCII
    white space separates.  Returns doc_id, runs (start in words from 0, length
    and period, by start, then period) and collapsed: the words left, joined by
    one space.  Texts that are null or without words have no runs and collapse to
    an empty text.  Rows are judged one by one, so repeated rows all stay.
    """
    return (docs.selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(text AS binary) AS text")
            .mapInArrow(_collapse(min_repeats, min_words), RESULT))
