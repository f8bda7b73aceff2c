"""Shards of nearly equal size that keep equal texts together.

Groups of equal texts stand in the order of their text's hash.  The smallest
capacity with which that order can be cut into the wanted number of shards is
found by binary search; whether a capacity suffices is checked by filling
shards greedily from the front.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattlake.llm.tables import stored

KEY_BITS = 63
ROWS_PER_BIN = 10_000


@dataclass
class Block:
    """Neighbouring groups: their first possible key, how many low bits of the
    key vary, their bytes and their number."""

    key: int
    bits: int
    size: int
    groups: int


def _cuts(sizes: list[int], capacity: int) -> list[int]:
    """Index of the first block of each shard after the first, filled greedily."""
    cuts, load = [], 0
    for i, size in enumerate(sizes):
        if load and load + size > capacity:
            cuts.append(i)
            load = 0
        load += size
    return cuts


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which greedy filling needs at most ``shards``."""
    low, high = max([-(-sum(sizes) // shards), *sizes], default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(_cuts(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def _undecided(blocks: list[Block], shards: int) -> list[Block]:
    """Blocks of several groups in which a cut of the best partition may fall.

    The best capacity lies between the mean shard and what cutting between
    whole blocks achieves.  The k-th cut moves forward as capacity grows, so it
    lies between the places these two capacities give it.
    """
    sizes = [b.size for b in blocks]
    high = smallest_capacity(sizes, shards)
    low = max([-(-sum(sizes) // shards), *(b.size for b in blocks if b.groups == 1)], default=0)
    large = max((b.size for b in blocks if b.groups > 1), default=0)
    first = _cuts(sizes, low)
    starts, at = [], 0
    for size in sizes:
        starts.append(at)
        at += size
    ranges = []
    for k in range(1, shards):
        begin = starts[first[k - 1]] - large if k <= len(first) else at - high
        ranges.append((begin, k * high))
    return [b for b, start in zip(blocks, starts) if b.groups > 1
            and any(start <= end and start + b.size >= begin for begin, end in ranges)]


def shard_bounds(groups: DataFrame, shards: int, radix_bits: int = 10) -> list[int]:
    """The first key of every shard but the first.

    ``groups`` has key (long, not negative) and size.  The driver sees sums
    over ranges of keys; only ranges in which a cut may fall are opened
    further, ``2 ** radix_bits`` parts at a time, until every cut lies between
    single groups.
    """
    def summed(part: DataFrame, bits: int) -> list[Block]:
        block = F.shiftright("key", bits)
        rows = (part.groupBy(block.alias("block"))
                .agg(F.sum("size").alias("size"), F.count("*").alias("groups"), F.min("key").alias("key"))
                .collect())
        return [Block(r["key"] if r["groups"] == 1 else r["block"] << bits, bits, r["size"], r["groups"])
                for r in rows]

    blocks = summed(groups, KEY_BITS - radix_bits)
    while True:
        blocks.sort(key=lambda b: b.key)
        todo = _undecided(blocks, shards)
        if not todo:
            break
        opened = {b.key for b in todo}
        blocks = [b for b in blocks if b.groups == 1 or b.key not in opened]
        for bits in {b.bits for b in todo}:
            inside = F.shiftright("key", bits).isin([b.key >> bits for b in todo if b.bits == bits])
            blocks += summed(groups.where(inside), max(0, bits - radix_bits))
    sizes = [b.size for b in blocks]
    return [blocks[i].key for i in _cuts(sizes, smallest_capacity(sizes, shards))]


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; a null text has no
    bytes), text_crc32 (null for a null text), shard and slot (the document's
    place in its shard, from 0 without gaps).  Equal texts, nulls among them,
    share a shard, so one very frequent text can make its shard larger than the
    rest; shards at the end stay empty if there are fewer texts than shards.
    """
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64("text"), 1).alias("key")), "sharding-rows")
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("size")), "sharding-groups")
    shard = F.lit(0)
    for bound in shard_bounds(groups, shards):
        shard = shard + (F.col("key") >= F.lit(bound)).cast("int")
    bins = max(1, rows.count() // (shards * ROWS_PER_BIN))
    placed = rows.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"),
                         F.pmod(F.xxhash64("doc_id", "key"), F.lit(bins)).alias("bin"))
    # Number rows inside small bins, then add the rows of the bins before.
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "bin").count()
               .select("shard", "bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    within = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("doc_id", "text_crc32"))
    return (placed.withColumn("within", within).join(offsets, ["shard", "bin"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("offset") + F.col("within") - 1).cast("long").alias("slot")))
