"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most ``max_bits`` bits, cut into
``max_bits // 2 + 1`` segments, agree in one segment up to a single bit.
Every segment is therefore indexed once for each of its bits with that bit left
out, and fingerprints that share such a variant are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.components import connected_components
from wattlake.llm.tables import stored

SEED = 42
BUCKET_ROWS = 20_000


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text, as an unsigned integer.

    A-Z count as a-z and ASCII white space separates words.  Shingles are
    ``shingle_words`` words joined by spaces, repeats included; a text with fewer
    words is one shingle, and one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = max(1, len(words) - shingle_words + 1)
    ends = ends[min(shingle_words, len(words)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[:last].tolist(), ends.tolist())],
                      dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and the fingerprint of the whole text as a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")),
                                 dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        compute, "doc_id long, fingerprint long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    count = max_bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    return list(zip(edges, [b - a for a, b in zip(edges, edges[1:])]))


def deletion_variants(values: DataFrame, max_bits: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row (bucket, fingerprint) for each segment and left-out bit.

    A bucket is a segment's value without one bit.  A bucket with more than
    about ``bucket_rows`` fingerprints is dealt into parts, and a fingerprint
    goes to one bucket for each pair of its own part with any part, so that all
    comparisons are still made but no task holds the whole bucket.
    """
    fp = F.col("fingerprint")
    slots = []
    for start, width in _segments(max_bits):
        part = F.shiftrightunsigned(fp, start).bitwiseAND(F.lit((1 << width) - 1))
        slots += [F.struct(F.lit(start + bit).alias("slot"),
                           part.bitwiseAND(F.lit(~(1 << bit))).alias("value")) for bit in range(width)]
    variants = values.select("fingerprint", F.explode(F.array(*slots)).alias("key")).select("fingerprint", "key.*")
    # Exact segment values that are frequent point to the buckets that are.
    exact = [F.struct(F.lit(start).alias("start"), F.lit(width).alias("width"),
                      F.shiftrightunsigned(fp, start).bitwiseAND(F.lit((1 << width) - 1)).alias("value"))
             for start, width in _segments(max_bits)]
    frequent = (values.select(F.explode(F.array(*exact)).alias("segment")).groupBy("segment")
                .count().where(F.col("count") > bucket_rows // 2))
    large = stored(
        frequent.select("segment.*", "count")
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .selectExpr("start + bit AS slot", "value & ~shiftleft(1L, bit) AS value", "count")
        .groupBy("slot", "value").agg(F.ceil(F.sum("count") / bucket_rows).cast("long").alias("parts")),
        "simhash-large-buckets")
    dealt = variants.join(large, ["slot", "value"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                        lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other))
    return dealt.select("slot", "value", F.explode(cells).alias("cell"), "fingerprint")


def _spanning_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect whatever is within ``max_bits`` inside one bucket.

    Fingerprints already reached are not compared again, so a tight cluster
    costs little more than one pass and yields one link per member.
    """
    left = values
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            near = np.bitwise_count((left ^ node).view(np.uint64)) <= max_bits
            if near.any():
                hits, left = left[near], left[~near]
                yield node, hits
                queue.extend(hits)


def _link_buckets(max_bits: int):
    """Compare the fingerprints of each bucket; rows arrive sorted by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def links(columns: np.ndarray) -> pa.RecordBatch:
            slot, value, cell, prints = columns
            new = np.ones(len(slot), bool)
            new[1:] = (slot[1:] != slot[:-1]) | (value[1:] != value[:-1]) | (cell[1:] != cell[:-1])
            starts = np.flatnonzero(new)
            lengths = np.diff(np.append(starts, len(slot)))
            pairs = starts[lengths == 2]
            left, right = prints[pairs], prints[pairs + 1]
            near = np.bitwise_count((left ^ right).view(np.uint64)) <= max_bits
            a, b = [left[near]], [right[near]]
            for start, length in zip(starts[lengths > 2], lengths[lengths > 2]):
                for node, hits in _spanning_links(np.unique(prints[start:start + length]), max_bits):
                    a.append(np.full(len(hits), node))
                    b.append(hits)
            found = np.stack([np.concatenate(a), np.concatenate(b)])
            return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

        for batch in batches:
            columns = np.stack([np.asarray(c) for c in batch.columns])
            last = columns[:3, -1:]
            # The last bucket may go on in the next batch.
            open_from = batch.num_rows - int(np.argmin(np.append(
                (columns[:3, ::-1] == last).all(axis=0), False)))
            if open_from == 0 and kept and (kept[-1][:3, -1:] == last).all():
                kept.append(columns)
                continue
            yield links(np.concatenate([*kept, columns[:, :open_from]], axis=1))
            kept = [columns[:, open_from:]]
        if kept:
            yield links(np.concatenate(kept, axis=1))
    return run


def link_fingerprints(values: DataFrame, max_bits: int = 4, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits.

    Not every such pair is listed; those that are missing are connected by way
    of others.  ``values`` holds each fingerprint once.
    """
    index = deletion_variants(values, max_bits, bucket_rows)
    return (index.repartition("slot", "value", "cell").sortWithinPartitions("slot", "value", "cell")
            .selectExpr("CAST(slot AS long) slot", "value", "cell", "fingerprint")
            .mapInArrow(_link_buckets(max_bits), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in steps.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id of the group.  Documents without words (null and empty texts) share
    fingerprint 0 and are linked like any others.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash-fingerprints")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    groups = connected_components(link_fingerprints(firsts.select("fingerprint"), max_bits))
    labelled = firsts.join(groups, firsts["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = stored(labelled.join(smallest, "component").select(
        F.col("fingerprint").alias("value"), "component_id"), "simhash-classes")
    return prints.join(classes, prints["fingerprint"] == classes["value"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
