"""Language identification as a mixture over languages.

A document is a mixture of languages.  Byte-trigram frequencies learned from
labelled documents give every word a likelihood under each language;
expectation-maximisation finds the language proportions that explain the
document's words best, and a penalised likelihood decides how many languages
the document needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.tables import text_slices

BUCKETS = 1 << 16
UNDETERMINED = "und"
EM_STEPS = 12
# Text taken at a time.  Its trigrams and words need many times its size in memory.
TEXT_BYTES = 512 << 10
# Signs beyond ASCII that belong to no word, such as dashes, quotes and emoji.
SIGNS = r"[^\x00-\x7F\p{L}\p{M}]+"
# Every byte that is no letter separates words; bytes above 127 belong to letters,
# once the signs are gone.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageProfiles:
    """Log-probability of each trigram bucket (rows) under each language."""

    languages: list[str]
    log_probs: np.ndarray


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all texts in one byte array, each text's start and end in it,
    and the bucket of the trigram at each byte; bucket 0 stands for no trigram."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    texts = pc.if_else(pc.match_substring_regex(texts, r"\p{L}"), pc.replace_substring_regex(texts, SIGNS, " "), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    letters = _LETTERS[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    buckets = np.zeros(len(letters), np.int64)
    if len(letters) > 2:
        wide = letters.astype(np.uint32)
        grams = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
        mixed = ((grams * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)
        buckets[:-2] = np.where(grams == 0x202020, 0, np.maximum(mixed, 1))
    # Trigrams must not reach into the next text.
    for back in (1, 2):
        last = offsets[1:] - back
        buckets[last[last >= offsets[:-1]]] = 0
    return letters, offsets, buckets


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in text_slices(batch, size=TEXT_BYTES):
            _, offsets, buckets = _trigrams(part.column("text"))
            codes, names = pd.factorize(part.column("lang").to_pandas())
            keys = np.repeat(codes, np.diff(offsets)) * BUCKETS + buckets
            counts = np.bincount(keys, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
            for name, row in zip(names, counts):
                totals[name] = totals.get(name, 0) + row
    for name, row in totals.items():
        used = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(row[used])],
            ["lang", "bucket", "n"])


def learn_profiles(labelled: DataFrame) -> LanguageProfiles:
    """Learn trigram frequencies from every row whose ``lang`` is not null.

    Only ``text`` and ``lang`` are read.  What reaches the driver is one count
    per language and bucket, whatever the size of the corpus.
    """
    counts = (labelled.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
              .mapInArrow(_count_trigrams, "lang string, bucket long, n long")
              .where("bucket > 0").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
              .toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS, len(languages)))
    table[counts["bucket"], counts["lang"].map({x: i for i, x in enumerate(languages)})] = counts["n"]
    log_probs = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * BUCKETS))
    log_probs[0] = 0
    return LanguageProfiles(languages, log_probs.astype(np.float32))


def _fit(likelihood: np.ndarray, starts: np.ndarray, doc: np.ndarray,
         allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each document by
    expectation-maximisation, and the log-likelihood they reach."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    words = np.diff(np.append(starts, len(doc)))[:, None]
    for _ in range(EM_STEPS):
        joint = likelihood * shares[doc]
        joint /= np.maximum(joint.sum(axis=1, keepdims=True), 1e-30)
        shares = np.add.reduceat(joint, starts) / words
    fit = np.log(np.maximum((likelihood * shares[doc]).sum(axis=1), 1e-30))
    return shares, np.add.reduceat(fit, starts)


def mixture(texts: pa.Array, profiles: LanguageProfiles) -> np.ndarray:
    """Language proportions of each text; a row of zeros if it has no letters."""
    letters, offsets, buckets = _trigrams(texts)
    result = np.zeros((len(texts), len(profiles.languages)))
    is_letter = letters != 32
    begins = is_letter.copy()
    begins[1:] &= ~is_letter[:-1]
    filled = offsets[:-1][np.diff(offsets) > 0]
    cut = begins.copy()
    cut[filled] = True
    begins[filled] = is_letter[filled]
    cuts = np.flatnonzero(cut)
    if not begins.any() or not profiles.languages:
        return result
    scores = np.stack([np.add.reduceat(column[buckets], cuts) for column in
                       np.ascontiguousarray(profiles.log_probs.T)], axis=1)
    is_word = begins[cuts]
    scores, cuts = scores[is_word], cuts[is_word]
    likelihood = np.exp(scores - scores.max(axis=1, keepdims=True))
    rows, starts, doc = np.unique(np.searchsorted(offsets, cuts, side="right") - 1,
                                  return_index=True, return_inverse=True)
    words = np.diff(np.append(starts, len(doc)))
    full, _ = _fit(likelihood, starts, doc, np.ones((len(rows), len(profiles.languages))))
    order = np.argsort(-full, axis=1, kind="stable")
    best = np.full(len(rows), -np.inf)
    chosen = np.zeros_like(full)
    active = np.arange(len(rows))
    # Add languages in order of their proportion while the likelihood gained
    # outweighs the penalty for another free proportion.
    for size in range(1, len(profiles.languages) + 1):
        allowed = np.zeros((len(active), full.shape[1]))
        np.put_along_axis(allowed, order[active, :size], 1.0, axis=1)
        mine = np.isin(doc, active) if len(active) < len(rows) else slice(None)
        lengths = words[active]
        shares, fit = _fit(likelihood[mine], np.cumsum(lengths) - lengths,
                           np.repeat(np.arange(len(active)), lengths), allowed)
        value = fit - size * np.log(lengths + 1)
        better = value > best[active]
        active, shares, value = active[better], shares[better], value[better]
        best[active], chosen[active] = value, shares
        if not len(active):
            break
    result[rows] = chosen
    return result


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Language proportions of every document.

    Returns doc_id, lang_pred (the language with the largest share), score
    (that share, 0 to 1), languages and shares (the selected set, largest
    first).  A text that is null, empty or without letters gets ``und``, score
    0 and empty lists.  Repeated rows are judged one by one.
    """
    names = np.array(profiles.languages, dtype=object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, size=TEXT_BYTES):
                shares = mixture(part.column("text"), profiles)
                order = np.argsort(-shares, axis=1, kind="stable")
                ranked = np.take_along_axis(shares, order, axis=1)
                kept = [int(k) for k in (ranked > 0).sum(axis=1)]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array([names[o[0]] if k else UNDETERMINED for o, k in zip(order, kept)], pa.string()),
                    pa.array([min(1.0, float(r[0])) if k else 0.0 for r, k in zip(ranked, kept)], pa.float64()),
                    pa.array([list(names[o[:k]]) for o, k in zip(order, kept)], pa.list_(pa.string())),
                    pa.array([r[:k].tolist() for r, k in zip(ranked, kept)], pa.list_(pa.float64())),
                ], ["doc_id", "lang_pred", "score", "languages", "shares"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, "doc_id long, lang_pred string, score double, languages array<string>, shares array<double>")
