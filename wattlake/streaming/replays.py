"""Which messages of a topic log were taken in already, as ranges of offsets.

A broker numbers the messages of a topic partition without gaps, so what a stream
has seen is a few ranges for each partition, however long the log is.  The ranges
after each micro-batch are stored under its id: a batch that is repeated after a
failure meets the same ranges as the first time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.sources.batches import KEY, folder_names, write_batch
from wattlake.sources.logs import unique_messages

RANGES = T.StructType([T.StructField("topic_partition", T.IntegerType()), T.StructField("first", T.LongType()),
                       T.StructField("last", T.LongType())])
# Offsets that one task puts in order.
BLOCK = 1 << 16


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Runs of consecutive offsets; those of one partition are cut at every BLOCK offsets."""
    keys = (messages.select("topic_partition", "topic_offset").distinct()
            .withColumn("block", F.floor(F.col("topic_offset") / BLOCK)))
    in_order = Window.partitionBy("topic_partition", "block").orderBy("topic_offset")
    return (keys.withColumn("run", F.col("topic_offset") - F.row_number().over(in_order))
            .groupBy("topic_partition", "block", "run")
            .agg(F.min("topic_offset").alias("first"), F.max("topic_offset").alias("last")).select(RANGES.names))


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible."""
    in_order = Window.partitionBy("topic_partition").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    return (ranges.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_order))
            .groupBy("topic_partition", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select(RANGES.names))


def new_messages(messages: DataFrame, seen: DataFrame) -> DataFrame:
    """One row of every message whose offset is in none of the ``seen`` ranges."""
    rows = unique_messages(messages)
    return rows.join(seen, (rows["topic_partition"] == seen["topic_partition"])
                     & rows["topic_offset"].between(seen["first"], seen["last"]), "left_anti")


def ranges_before(spark: SparkSession, state: str, batch_id: int) -> DataFrame:
    """What was seen before a micro-batch."""
    names = [n for n in folder_names(spark, state) if n.startswith(f"{KEY}=") and int(n.partition("=")[2]) < batch_id]
    return spark.read.schema(RANGES).parquet(f"{state}/{max(names)}") if names else spark.createDataFrame([], RANGES)


def write_new_messages(path: str, state: str, guard: Callable[[], None] | None = None,
                       ) -> Callable[[DataFrame, int], None]:
    """A writer of micro-batches that leaves out replayed messages.

    The batch goes into the table at ``path``; its offsets are then read back from
    there and join the ranges in the folder ``state``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{batch_id:010d}"
        seen = ranges_before(spark, state, batch_id)
        write_batch(new_messages(batch, seen), path, name, guard=guard)
        taken = spark.read.schema(batch.schema).parquet(f"{path}/{KEY}={name}")
        write_batch(merged_ranges(seen.union(offset_ranges(taken))), state, name, guard=guard)
    return write
