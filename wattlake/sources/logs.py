"""Topic logs: delivered broker records with partition, offset and arrival time.

A log is read either as a batch snapshot or as a stream from its first
record.  Records that share ``topic_partition`` and ``topic_offset`` are
replayed copies of one message; :func:`unique_messages` keeps one of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.schemas import LOG_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Path of the parquet table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_topic_log(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """Batch snapshot of a topic log stored as parquet.

    Parquet splits only at row groups, so a log written as a few large row
    groups scans in a few tasks.  With ``spread``, such a scan is dealt
    round-robin over the cluster's cores before anything is decoded, so JSON
    decoding runs on every core; a log that already scans in at least that
    many tasks is left as it is.
    """
    log = spark.read.schema(LOG_SCHEMA).parquet(path)
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if log.rdd.getNumPartitions() < cores:
            log = log.repartition(cores)
    return log


def stream_topic_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     spread: bool = False) -> DataFrame:
    """A topic log stored as parquet files, read as a stream from its first file.

    ``path`` may name a folder that receives new files or a single file; a
    single file is read through a glob so the file source accepts it.  With
    ``spread`` each micro-batch is dealt round-robin over the cluster's cores
    before decoding; use it when the log arrives as a few large files, which
    would otherwise decode in a few tasks.  A log of many files needs no
    spreading and should not pay its shuffle.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet"):
        path = f"{path[:-1]}[{path[-1]}]"  # a pattern that matches this name only
    log = reader.parquet(path)
    return log.repartition(spark.sparkContext.defaultParallelism) if spread else log


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "earliest", options: dict | None = None,
                       ) -> DataFrame:
    """A topic read from Kafka, shaped like a stored topic log.

    Needs the Kafka connector on the classpath.  ``starting_offsets`` defaults
    to the first record so a first start reads the backlog too.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().selectExpr(
        "CAST(partition AS INT) AS topic_partition", "offset AS topic_offset",
        "timestamp AS arrival_ts", "value")


def unique_messages(df: DataFrame) -> DataFrame:
    """One row per (topic_partition, topic_offset).

    Replayed copies are identical rows, so in a batch a plain ``distinct``
    collapses them; the source coordinates make every message's row unique, so
    this never merges two messages and never skews.  Copies are brought together
    first: hardly any lie in the same part of the log, where looking for them
    would only fill memory.
    Callers project away bulky columns first to keep the shuffle small.  On a
    stream only the key is kept in the state store, so later copies are
    dropped whichever batch they arrive in.
    """
    if df.isStreaming:
        return df.dropDuplicates(["topic_partition", "topic_offset"])
    return df.repartition("topic_partition", "topic_offset").distinct()
