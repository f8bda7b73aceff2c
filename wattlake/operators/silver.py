"""Silver: valid readings with event time, date and hour, and rounded measures.

``event_time`` is parsed strictly (see ``parse_event_time``); an unparseable
time gives nulls for it, ``date`` and ``hour`` but keeps the row.  Measures are
rounded half away from zero to two places under unit names; ``power_kw`` is
watts / 1000.  Out-of-range values are kept: quality checks report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions import date_text, hour_text, parse_event_time
from wattlake.schemas import SILVER_COLUMNS, SOURCE_COLUMNS


def valid_readings(bronze: DataFrame) -> DataFrame:
    """Bronze rows flagged valid."""
    return bronze.where(F.col("is_valid"))


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` and its UTC ``date`` ('yyyy-MM-dd') and ``hour`` ('HH')."""
    return df.withColumn("event_time", parse_event_time(F.col("timestamp"))).withColumns({
        "date": date_text(F.col("event_time")),
        "hour": hour_text(F.col("event_time")),
    })


def with_unit_measures(df: DataFrame) -> DataFrame:
    """Add the measures rounded to two places under unit names; raw ones stay."""
    return df.withColumns({
        "temperature_c": F.round("temperature", 2),
        "humidity_pct": F.round("humidity", 2),
        "pressure_hpa": F.round("pressure", 2),
        "vibration_mm": F.round("vibration", 2),
        "power_kw": F.round(F.col("power_consumption") / 1000, 2),
    })


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Silver rows from bronze rows (batch or stream); stateless."""
    return (bronze.transform(valid_readings).transform(with_event_time)
            .transform(with_unit_measures)
            .select(*[c for c in SOURCE_COLUMNS if c in bronze.columns], *SILVER_COLUMNS))


def silver_view(silver: DataFrame) -> DataFrame:
    """The published silver columns, without source coordinates."""
    return silver.select(*SILVER_COLUMNS)
