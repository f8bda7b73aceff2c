"""Exact duplicates of whole texts, found by a stream with lasting state.

The stream reads the files of a table as they arrive.  Its state, on disk in
RocksDB and never expired, holds for every digest met so far how many rows had
it, the doc_id of the row that stays and the place (file and row) of that row's
content.  A digest met more than once is a hit: only then are full texts
compared, byte by byte.  Everything here is built-in column expressions.

A digest's rows are counted in up to ``SPREAD`` parts, so a text that makes up
a large share of a table is spread over that many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.tables import stored
from wattlake.session import fresh_folder
from wattlake.streaming.changelog import read_latest, start_upsert_stream

SPREAD = 64
ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Many small stores would otherwise reserve several megabytes of disk each.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _rows(read, path: str, digest: Callable[[Column], Column]) -> DataFrame:
    """Digest, part, place and text of every row; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    place = F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    # The pattern matches this one name; unlike a name, it may stand for a single file too.
    return (read.schema("doc_id bigint, text string").parquet(f"{path[:-1]}[{path[-1]}]")
            .select(digest(text).alias("digest"), place.alias("place"), text.alias("text"))
            .withColumn("part", F.pmod(F.xxhash64("place.file", "place.row"), F.lit(SPREAD))))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for as long as a stream takes to start and copy them."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def update_digests(spark: SparkSession, path: str, state: str,
                   digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Take the files of a table that are new since the last call into the state.

    ``state`` is the folder that keeps the state between calls.  Returns all
    that is known: digest, part, stays (doc_id, file and row of the part's row
    with the largest doc_id) and copies.
    """
    counted = (_rows(spark.readStream, path, digest).groupBy("digest", "part")
               .agg(F.max("place").alias("stays"), F.count("*").alias("copies")))
    with _settings(spark, ON_DISK):
        stream = start_upsert_stream(counted, f"{state}/digests", f"{state}/checkpoint", available_now=True)
    stream.awaitTermination()
    return read_latest(spark, f"{state}/digests", ["digest", "part"], ["stays", "copies"])


def _decided(place: str, stays: str, copies: str) -> list[Column]:
    return [F.col(f"{place}.doc_id").alias("doc_id"), F.col(f"{stays}.doc_id").alias("keep_id"),
            F.col(copies).alias("group_size"), (F.col(place) == F.col(stays)).alias("kept")]


def exact_duplicates(spark: SparkSession, path: str, state: str | None = None,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of the table at ``path``: which of its equals stays.

    Returns doc_id, keep_id, group_size, kept and digest.  Of equal texts the
    row with the largest doc_id stays; among rows that share it, the last by
    file and row; a row without a doc_id only if all are without.  The table
    needs the columns doc_id and text; others are not read.  Pass ``state`` to
    go on from an earlier call; the table may have more files since then.
    """
    parts = update_digests(spark, path, state or fresh_folder(spark, "text-digests"), digest)
    groups = parts.groupBy("digest").agg(F.max("stays").alias("stays"), F.sum("copies").alias("copies"))
    known = stored(parts.select("digest", "part").join(groups, "digest"), "text-groups")

    rows = _rows(spark.read, path, digest)
    hits = rows.join(known.where("copies > 1").select("digest", "part"), ["digest", "part"])
    # All texts of a digest are equal if the least and the greatest are.
    texts = (hits.groupBy("digest", "part").agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
             .groupBy("digest").agg(F.min("least").alias("least"), F.max("greatest").alias("greatest")))
    clashes = stored(texts.where("least <> greatest").select("digest"), "text-clashes")

    same = rows.drop("text").join(known, ["digest", "part"]).select(*_decided("place", "stays", "copies"), "digest")
    if clashes.isEmpty():
        return same
    # Different texts with one digest are told apart by the texts themselves.
    apart = rows.join(clashes, "digest")
    by_text = apart.groupBy("digest", "text").agg(F.max("place").alias("stays"), F.count("*").alias("copies"))
    return same.join(clashes, "digest", "left_anti").select(same.columns).unionByName(
        apart.join(by_text, ["digest", "text"]).select(*_decided("place", "stays", "copies"), "digest"))
