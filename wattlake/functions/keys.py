"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_key(*cols: Column) -> Column:
    """A SHA-256 hex key over the given values, the same on every rerun.

    Each value is written as ``<length>:<text>`` (``~`` for null) before
    hashing, so distinct tuples, including ones that differ only by a null or
    an empty string, never share an encoding.
    """
    parts = [
        F.coalesce(F.concat(F.length(c.cast("string")).cast("string"), F.lit(":"),
                            c.cast("string")), F.lit("~"))
        for c in cols
    ]
    return F.sha2(F.concat_ws("|", *parts), 256)
