"""From raw documents to token ids: a corpus for language-model training.

Stages run in order, each on all that the one before kept.  Every stage is a
function of (spark, docs, data_dir); its result is written as Parquet and read
again as the next one's ``docs``.

A document is known by its doc_id and text together, so documents without a
doc_id, and different texts under one doc_id, are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm import language, line_dedup, mixing, queries, simhash
from wattlake.llm.tables import stored


OWN = ["doc_id", "source", "text"]


def packed(docs: DataFrame) -> DataFrame:
    """Documents with a key (a hash of doc_id and text, never null) and with the
    columns that no stage works on in one struct, so that their names never clash."""
    rest = [docs[c] for c in docs.columns if c not in OWN]
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), *OWN,
                       F.struct(F.lit(0).alias("_"), *rest).alias("rest"))


def unpacked(rows: DataFrame, names: list[str], **changed: Column) -> DataFrame:
    """The columns of the documents again, some of them computed anew."""
    own = {c: F.col(c) for c in OWN} | changed
    return rows.select(*[own.get(c, F.col("rest")[c]).alias(c) for c in names])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language: null, empty and letterless texts.

    Where no document has a label to learn from, all stay.
    """
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs
    rows = packed(docs)
    found = language.identify_languages(rows.select(F.col("key").alias("doc_id"), "text"), profiles)
    rejected = found.where(F.col("lang_pred") == language.UNDETERMINED).select(F.col("doc_id").alias("key"))
    return unpacked(rows.join(rejected, "key", "left_anti"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document has; n_chars follows the text."""
    cut = line_dedup.drop_repeated_lines(packed(docs))
    return unpacked(cut, docs.columns, n_chars=F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group.

    That is the one with the smallest doc_id; one without a doc_id stays only
    if the whole group has none.  Among different texts with that doc_id, the
    smallest hash decides.  Rows with equal doc_id and text become one.
    """
    rows = packed(docs)
    groups = (simhash.near_duplicates(rows.select(F.col("key").alias("doc_id"), "text"), shingle_words=4, max_bits=4)
              .groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("component_id")))
    kept = (rows.select("key", "doc_id").join(groups, "key").groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
            .select("first.key"))
    return unpacked(rows.join(kept, "key", "left_semi").dropDuplicates(["key"]), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every document as often as the mix of sources asks for.

    A document without a doc_id is drawn by a hash of its text.
    """
    rows = packed(docs).withColumn("drawn", F.coalesce(F.col("doc_id").cast("long"), "key"))
    # The mix decides by these three, so documents that share them share the copies.
    copies = (mixing.sample_mixture(rows.select(F.col("drawn").alias("doc_id"), "source", "text"))
              .groupBy(F.col("doc_id").alias("its"), F.col("source").alias("from"), F.col("size").alias("words"))
              .agg(F.max("copies").alias("copies")).where("copies > 0"))
    taken = (rows.join(copies, (F.col("drawn") == F.col("its")) & F.col("source").eqNullSafe(F.col("from"))
                       & (mixing.word_count(F.col("text")) == F.col("words")))
             .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))
    return unpacked(taken, docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document taken, with their count and digests."""
    return queries.token_round_trip(docs, queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"), with_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
