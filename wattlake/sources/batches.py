"""Tables that streams fill, one folder for each micro-batch.

A micro-batch is written aside and then renamed to ``batches=<id>``, so it
appears whole or not at all, and a batch that is repeated after a failure finds
its folder and adds nothing.  :func:`compact` merges neighbouring batches into
one folder ``batches=<first>-<last>``, published the same way.

* :func:`read_batches` takes merged folders where there are any and single
  batches for the rest, so it sees every row once at any moment.
* :func:`stream_batches` reads the single batches only.  They stay where they
  are, so a stream can stop before a compaction and go on after it.

The file system must rename folders atomically, as stream checkpoints need it
too.  Folders that a merge has made obsolete stay until the storage's own rules
remove them; keep those that a stream may still have to read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from wattlake.session import unsorted_writes

MERGED_BYTES = 1 << 30
KEY = "batches"


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    folder, fs = hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def publish(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file or folder in one step, unless ``target`` exists."""
    (old, _), (new, fs) = hadoop_path(spark, source), hadoop_path(spark, target)
    if fs.exists(new):
        return False
    fs.mkdirs(new.getParent())
    context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(spark._jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(fs.makeQualified(old), fs.makeQualified(new), no_options)
        return True
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise


def write_batch(df: DataFrame, path: str, name: str, partition_by: list[str] | None = None,
                guard: Callable[[], None] | None = None) -> bool:
    """Write a folder of the table; returns False if it is there already.

    ``guard`` is called when all files are written and raises an error if they
    must not be published.
    """
    spark = df.sparkSession
    target, staged = f"{path}/{KEY}={name}", f"{path}/_staged-{uuid.uuid4().hex}"
    folder, fs = hadoop_path(spark, staged)
    if fs.exists(hadoop_path(spark, target)[0]):
        return False
    try:
        with unsorted_writes(spark):
            df.write.partitionBy(*partition_by or []).parquet(staged)
        if guard:
            guard()
        return publish(spark, staged, target)
    finally:
        if fs.exists(folder):  # not published: what was written just now goes
            fs.delete(folder, True)


def append_batches(df: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                   available_now: bool = False, query_name: str | None = None,
                   partition_by: list[str] | None = None,
                   guard: Callable[[], None] | None = None,
                   write: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Append a stream to a table, each micro-batch exactly once.

    ``write`` takes the place of the plain :func:`write_batch`.
    """
    def write_whole(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, f"{batch_id:010d}", partition_by, guard)

    writer = df.writeStream.foreachBatch(write or write_whole).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def live_batches(names: list[str]) -> list[str]:
    """Those of the given folders that together hold every batch once."""
    spans = []
    for name in names:
        if name.startswith(f"{KEY}="):
            first, _, last = name.removeprefix(f"{KEY}=").partition("-")
            spans.append((int(first), -int(last or first), name))
    live, covered = [], -1
    for first, last, name in sorted(spans):
        if first > covered:
            live.append(name)
            covered = -last
    return live


def _read(spark: SparkSession, path: str, names: list[str], schema: StructType) -> DataFrame:
    if not names:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(StructType([*schema.fields]).add(KEY, StringType())).option("basePath", path)
            .parquet(*[f"{path}/{n}" for n in names]).select(*schema.names))


def is_batch_table(spark: SparkSession, path: str) -> bool:
    return any(n.startswith(f"{KEY}=") for n in folder_names(spark, path))


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table as it stands now."""
    return _read(spark, path, live_batches(folder_names(spark, path)), schema)


def stream_batches(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The table's batches as a stream, whatever was merged in between.

    However long a stream has been stopped, no file counts as too old for it.
    """
    folder, fs = hadoop_path(spark, path)
    fs.mkdirs(folder)
    reader = (spark.readStream.schema(StructType([*schema.fields]).add(KEY, StringType()))
              .option("basePath", path).option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{path}/{KEY}={'?' * 10}").select(*schema.names)


def compact(spark: SparkSession, path: str, schema: StructType, partition_by: list[str] | None = None,
            merged_bytes: int = MERGED_BYTES) -> int:
    """Merge neighbouring batches of up to ``merged_bytes`` in all.

    Returns the number of folders written.  Streams may append and readers read
    meanwhile; a run that is stopped leaves the table as it was, and so does one
    that another run has overtaken.
    """
    groups: list[list[str]] = [[]]
    size = 0
    for name in live_batches(folder_names(spark, path)):
        folder, fs = hadoop_path(spark, f"{path}/{name}")
        more = fs.getContentSummary(folder).getLength()
        if groups[-1] and size + more > merged_bytes:
            groups.append([])
            size = 0
        groups[-1].append(name)
        size += more
    written = 0
    for group in groups:
        if len(group) > 1:
            first = group[0].removeprefix(f"{KEY}=").partition("-")[0]
            last = group[-1].removeprefix(f"{KEY}=").rpartition("-")[2]
            rows = _read(spark, path, group, schema).hint("rebalance", *partition_by or [])
            written += write_batch(rows, path, f"{first}-{last}", partition_by)
    return written
