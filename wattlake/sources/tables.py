"""Lake tables stored as parquet folders."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattlake.session import unsorted_writes


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None,
               columns: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Snapshot of a stored table.

    Pass ``schema`` for partitioned tables, so partition values keep their
    declared types instead of inferred ones.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Rows appended to a stored table, read as a stream."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                    fmt: str = "parquet", dynamic: bool = False,
                    sort_within: list[str] | None = None) -> None:
    """Replace a table (or, with ``dynamic``, only the partitions written).

    ``sort_within`` sorts each output file by those columns (a local sort,
    no shuffle), so parquet row-group statistics let equality and range
    filters on them skip most of the file.  Parquet files are compressed with
    zstd: keys in hexadecimal take half the room that snappy leaves them.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        # Rebalance lets adaptive execution size output files per partition
        # value instead of writing one small file per task and value.
        df = df.hint("rebalance", *partition_by)
        if sort_within:
            df = df.sortWithinPartitions(*partition_by, *sort_within)
        writer = df.write.format(fmt).mode("overwrite").partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    with unsorted_writes(df.sparkSession) if partition_by and not sort_within else nullcontext():
        writer.save(path)


def append_stream(df: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                  available_now: bool = False, query_name: str | None = None,
                  partition_by: list[str] | None = None, fmt: str = "parquet",
                  ) -> StreamingQuery:
    """Append a stream to a table, with progress checkpointed for restarts.

    The file sink commits each micro-batch once through its own log, so a
    restart from the checkpoint neither loses nor repeats rows.
    """
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
