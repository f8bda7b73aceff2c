"""Event-time parsing and time keys (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or space, time, optional fraction of up
# to six digits, optional zone 'Z' or +-HH:mm.  Anything else is unparseable.
EVENT_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
)
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def parse_event_time(text: Column) -> Column:
    """The instant named by an ISO-8601 text; text without a zone is UTC.

    Returns null for any text outside ``EVENT_TIME_PATTERN`` or naming no real
    time (such as 24:00 or 30 February); the caller keeps the row.
    """
    zone = F.regexp_extract(text, EVENT_TIME_PATTERN, 2)
    zoned = F.when(zone == "", F.concat(text, F.lit("Z"))).otherwise(text)
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(zoned))


def date_text(ts: Column) -> Column:
    """UTC date as 'yyyy-MM-dd' text."""
    return F.date_format(ts, "yyyy-MM-dd")


def hour_text(ts: Column) -> Column:
    """UTC hour as two-digit text '00'-'23'."""
    return F.date_format(ts, "HH")


def minute_key(ts: Column) -> Column:
    """BIGINT yyyyMMddHHmm of the UTC minute holding ``ts``."""
    return F.date_format(ts, "yyyyMMddHHmm").cast("bigint")


def hour_key(date: Column, hour: Column) -> Column:
    """BIGINT yyyyMMddHH00 from a 'yyyy-MM-dd' date text and an hour number."""
    day = F.regexp_replace(date, "-", "").cast("bigint")
    return (day * 100 + hour.cast("bigint")) * 100


def strict_date(text: Column) -> Column:
    """A DATE when the text is exactly yyyy-MM-dd and a real date, else null."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
