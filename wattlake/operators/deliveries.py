"""What the topic logs really hold: lost, replayed and re-sent messages, and fields."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.decode import NOT_FINITE
from wattlake.streaming.replays import merged_ranges, offset_ranges

PLACE = ["arrival_ts", "topic_partition", "topic_offset"]


def topic_delivery_audit(logs: dict[str, DataFrame]) -> DataFrame:
    """Messages of every topic partition: found, missing, replayed and re-sent.

    Records that share partition and offset are one message.  A message is
    re-sent if an earlier one of its topic has the same non-empty body; bodies
    are compared by their SHA-256.  Of each body only the first message is
    counted apart, so no pairs are formed and copies never meet in one task.
    """
    def audit(topic: str, log: DataFrame) -> DataFrame:
        body = F.when(F.length("value") > 0, F.sha2("value", 256))
        messages = (log.groupBy("topic_partition", "topic_offset")
                    .agg(F.count("*").alias("records"), F.min("arrival_ts").alias("arrival_ts"), F.min(body).alias("body")))
        firsts = (messages.where("body IS NOT NULL").groupBy("body").agg(F.min(F.struct(*PLACE)).alias("first"))
                  .groupBy(F.col("first.topic_partition").alias("topic_partition")).agg(F.count("*").alias("new_bodies")))
        counts = messages.groupBy("topic_partition").agg(
            F.min("topic_offset").alias("first_offset"), F.max("topic_offset").alias("last_offset"),
            F.count("*").alias("messages"), F.sum("records").alias("records"), F.count("body").alias("bodies"))
        return counts.join(firsts, "topic_partition", "left").select(
            F.lit(topic).alias("topic"), "topic_partition", "first_offset", "last_offset", "messages",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
            (F.col("records") - F.col("messages")).alias("replayed_records"),
            (F.col("bodies") - F.coalesce("new_bodies", F.lit(0))).alias("resent_messages"))

    return reduce(DataFrame.union, [audit(topic, log) for topic, log in logs.items()])


def missing_offset_ranges(log: DataFrame) -> DataFrame:
    """First and last offset of every gap between the messages of a topic partition."""
    following = F.lead("first").over(Window.partitionBy("topic_partition").orderBy("first"))
    return (merged_ranges(offset_ranges(log)).withColumn("following", following).where("following IS NOT NULL")
            .select("topic_partition", (F.col("last") + 1).alias("first_missing"),
                    (F.col("following") - 1).alias("last_missing")))


def message_field_profile(logs: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Fields and JSON types that the bodies of each topic hold.

    ``logs`` has each topic's log and the fields that its decoder knows.  Returns
    topic, field, json_type, messages, first_arrival, last_arrival and is_known.
    Bodies that are no JSON objects form one row with null field and type.  A
    body that repeats a name counts as no object unless the session setting
    ``spark.sql.variant.allowDuplicateKeys`` is on; then the last value counts.
    """
    def profile(topic: str, log: DataFrame, known: list[str]) -> DataFrame:
        text = F.col("value").cast("string")
        # The bare token NaN is a number of no value; any number stands for its type.
        parsed = F.try_parse_json(F.regexp_replace(F.when(F.is_valid_utf8(text), text), NOT_FINITE, "$10"))
        kinds = F.expr("""CASE WHEN kind IS NULL THEN NULL WHEN kind = 'VOID' THEN 'null'
            WHEN kind = 'STRING' THEN 'string' WHEN kind = 'BOOLEAN' THEN 'boolean'
            WHEN kind LIKE 'OBJECT%' THEN 'object' WHEN kind LIKE 'ARRAY%' THEN 'array' ELSE 'number' END""")
        messages = (log.select(*PLACE, "value").distinct().select("arrival_ts", parsed.alias("body"))
                    .withColumn("body", F.when(F.schema_of_variant("body").startswith("OBJECT"), F.col("body"))))
        # Each object gives its fields; each other body gives one row without a field.
        explode = messages.sparkSession.tvf.variant_explode_outer(F.col("body").outer())
        fields = messages.lateralJoin(explode).select(
            "arrival_ts", F.col("body").isNotNull().alias("is_object"), F.col("key").alias("field"),
            F.schema_of_variant("value").alias("kind"))
        return (fields.where("field IS NOT NULL OR NOT is_object")
                .groupBy("field", kinds.alias("json_type"))
                .agg(F.count("*").alias("messages"), F.min("arrival_ts").alias("first_arrival"),
                     F.max("arrival_ts").alias("last_arrival"))
                .select(F.lit(topic).alias("topic"), "field", "json_type", "messages", "first_arrival", "last_arrival",
                        F.col("field").isin(known).alias("is_known")))

    return reduce(DataFrame.union, [profile(topic, log, known) for topic, (log, known) in logs.items()])
