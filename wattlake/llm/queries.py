"""Each operator applied to the tables of a data folder, as (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm import (bpe, collision_search, exact_dedup, language, lexical_search, line_dedup, main_text,
                          mixing, periodic_runs, sharding, simhash, token_files, tree_search)

# One document in five is kept out of training, to measure accuracy on.
HELD_OUT = "crc32(CAST(CAST(doc_id AS string) AS binary)) % 5 = 0"
QUERY_VECTOR = "vec_id % 20 = 0"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """Content of a vocabulary file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.where(f"NOT ({HELD_OUT})"))
    return language.identify_languages(docs, profiles).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score", "languages", "shares")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document in freshly written token files."""
    files = token_files.write_token_files(_table(spark, data_dir, "documents"),
                                          tokenizer_file("byte_bpe_50k.json").decode())
    return token_files.token_digests(token_files.read_token_files(files))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes with equal texts together."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with source weights 5, 2, 1 takes."""
    return mixing.sample_mixture(_table(spark, data_dir, "documents"))


def token_round_trip(docs: DataFrame, ranks: bytes, with_ids: bool = False) -> DataFrame:
    """Number and hash of every text's token ids and hash of what they decode to;
    ``with_ids`` adds the ids themselves."""
    return bpe.encode_and_decode(docs, ranks).select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          *["ids"] * with_ids,
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, encoded and decoded again, as digests."""
    return token_round_trip(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products found for every twentieth vector."""
    return collision_search.nearest_by_collisions(_table(spark, data_dir, "embeddings"), QUERY_VECTOR, 20)


def highest_vector_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact 20 highest whole-number products for every twentieth vector."""
    return tree_search.highest_products(_table(spark, data_dir, "embeddings"), QUERY_VECTOR, 20, scale=64)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, data_dir, "pages")
    return main_text.extract_main_text(pages, main_text.learn_blocks(pages))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """The number of periodic runs of every text, the longest one, and digests of
    the list of runs and of the text with each run cut to one period."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (periodic_runs.collapse_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
                    "longest.length", (-F.col("longest.col3")).alias("period"),
                    F.expr("1000 * longest.length DIV -longest.col3").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return lexical_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), 50)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays."""
    return (exact_dedup.exact_duplicates(spark, f"{data_dir}/documents.parquet")
            .withColumnRenamed("digest", "text_sha256"))
