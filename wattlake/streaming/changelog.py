"""An upsert sink for stateful streaming aggregations.

A streaming aggregation in ``update`` mode emits, per micro-batch, the new
value of every group the batch touched.  The sink writes each batch into its
own folder ``batch_id=<n>`` with overwrite, so a micro-batch replayed after a
failure rewrites the same folder instead of adding rows.  Readers keep, per
key, the row of the highest batch id.  Writes cost only the changed groups;
the read is one aggregate that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_upsert_stream(updates: DataFrame, path: str, checkpoint: str,
                        trigger: str | None = None, available_now: bool = False,
                        query_name: str | None = None) -> StreamingQuery:
    """Run a streaming aggregation in update mode into the changelog at ``path``.

    An empty ``batch_id=-1`` folder with the output schema is written first,
    so the changelog can be read before any micro-batch has run.
    """
    spark = updates.sparkSession
    spark.createDataFrame([], updates.schema).write.mode("overwrite").parquet(
        f"{path}/batch_id=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_latest(spark: SparkSession, path: str, keys: list[str],
                values: list[str]) -> DataFrame:
    """Current value of every key in a changelog (null keys are keys too)."""
    log = spark.read.parquet(path)
    return (log.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
            .select(*keys, *[F.col("v").getField(v).alias(v) for v in values]))
