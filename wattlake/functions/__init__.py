"""Column expressions shared by the operators (all built-in, JVM-side)."""

from wattlake.functions.decode import decode_json_object
from wattlake.functions.keys import stable_key
from wattlake.functions.numeric import exact_mean, exact_sum, fixed_point
from wattlake.functions.times import (
    date_text, hour_key, hour_text, minute_key, parse_event_time, strict_date,
)

__all__ = [
    "decode_json_object", "stable_key", "exact_mean", "exact_sum", "fixed_point",
    "date_text", "hour_key", "hour_text", "minute_key", "parse_event_time", "strict_date",
]
