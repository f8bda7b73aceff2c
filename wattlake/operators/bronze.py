"""Bronze: every delivered telemetry message, decoded and flagged.

Bronze keeps every message, valid or not.  A message is valid when its
``timestamp``, ``site_id`` and ``asset_id`` are all present (an empty text
counts as present).  ``ingestion_timestamp`` is the broker arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions import decode_json_object
from wattlake.schemas import BRONZE_COLUMNS, SOURCE_COLUMNS, TELEMETRY_BODY, TELEMETRY_FIELDS
from wattlake.sources.logs import unique_messages

REQUIRED_FIELDS = ["timestamp", "site_id", "asset_id"]


def decode_telemetry(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode telemetry bodies into the eleven fields, one row per record.

    Source coordinates are kept, plus any log columns named in ``keep``.
    """
    body = decode_json_object(F.col("value"), TELEMETRY_BODY)
    # Expanded by a generator, the body is parsed once: filters on its fields stay
    # behind it, where a projection would let each of them parse the body again.
    return log.select(*SOURCE_COLUMNS, *keep, F.col("arrival_ts").alias("ingestion_timestamp"),
                      F.inline_outer(F.array(body))).select(
        *SOURCE_COLUMNS, *keep, *TELEMETRY_FIELDS, "ingestion_timestamp")


def flag_validity(decoded: DataFrame) -> DataFrame:
    """Add ``is_valid``; drops nothing."""
    valid = F.lit(True)
    for field in REQUIRED_FIELDS:
        valid = valid & F.col(field).isNotNull()
    return decoded.withColumn("is_valid", valid)


def bronze_rows(log: DataFrame) -> DataFrame:
    """Bronze rows (with source coordinates) from a topic log, batch or stream.

    Bodies are decoded before replayed copies are collapsed, so the shuffle
    that collapses them carries decoded columns rather than raw bodies, which
    may hold kilobytes of diagnostics.
    """
    return unique_messages(flag_validity(decode_telemetry(log))).select(
        *SOURCE_COLUMNS, *BRONZE_COLUMNS)


def bronze_view(bronze: DataFrame) -> DataFrame:
    """The published bronze columns, without source coordinates."""
    return bronze.select(*BRONZE_COLUMNS)


def bronze_rejects(log: DataFrame) -> DataFrame:
    """Messages bronze marks invalid, with the raw body and the missing fields.

    ``missing`` lists the null required fields in the order timestamp,
    site_id, asset_id, joined by commas.
    """
    decoded = decode_telemetry(log, keep=("arrival_ts", "value"))
    missing = F.concat_ws(",", *[F.when(F.col(f).isNull(), F.lit(f)) for f in REQUIRED_FIELDS])
    invalid = flag_validity(decoded).where(~F.col("is_valid"))
    return unique_messages(
        invalid.select(*SOURCE_COLUMNS, "arrival_ts", "value", missing.alias("missing")))
