"""Decoding of JSON message bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = "wattlake_end_of_body"
NUMBER = r"^-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\z"
# Number tokens that the reader accepts although JSON has none of them.
NOT_FINITE = r"([:,\[]\s*)[+-]?(?:NaN|Infinity|INF)(?=\s*[,}\]])"


def _strict_fields(row: Column, text: Column, fields: T.StructType) -> Column:
    """``row`` with null for values whose JSON type does not suit their field, and
    with numbers in text fields as they were sent.

    The reader takes the text "NaN" for a number, true, {...} or [...] for a text,
    and writes 1.50 as 1.5.  Only rows with such a value pay for a second look
    at the body.
    """
    body = F.try_parse_json(F.regexp_replace(text, NOT_FINITE, "$1null"))
    suspects, strict = F.lit(False), []
    for field in fields:
        value = row[field.name]
        kind = F.schema_of_variant(F.try_variant_get(body, f"$.{field.name}", "variant"))
        if isinstance(field.dataType, T.StringType):
            odd = value.startswith("{") | value.startswith("[") | value.isin("true", "false") | value.rlike(NUMBER)
            wrong = kind.rlike("^(BOOLEAN|OBJECT|ARRAY)")
            # A nested object may hold the same name, so the number found must be equal.
            sent = F.regexp_extract(text, rf'"{field.name}"\s*:\s*(-?\d[\d.eE+-]*)', 1)
            same = sent.try_cast("double") == value.try_cast("double")
            value = F.when((kind != "STRING") & same, sent).otherwise(value)
        else:
            odd = F.isnan(value) | (F.abs(value) == float("inf"))
            wrong = kind == "STRING"
        odd = F.coalesce(odd, F.lit(False))
        suspects = suspects | odd
        strict.append(F.when(~(odd & F.coalesce(wrong, F.lit(False))), value).alias(field.name))
    return F.when(suspects, F.struct(*strict, row[MARK].alias(MARK))).otherwise(row)


def decode_json_object(value: Column, ddl: str) -> Column:
    """Decode a binary UTF-8 JSON object body into a struct of ``ddl`` fields.

    Fields match by exact, case-sensitive name and unknown fields are ignored.
    A field that is missing, JSON null or of the wrong JSON type is null while
    the other fields keep their values; a number in a text field keeps its
    text; the bare token NaN is NaN.  A body that is not a JSON object
    (malformed, truncated, empty, an array) or not valid UTF-8 yields nulls
    for all fields.  The row itself is never dropped.

    ``ddl`` may name text and floating-point fields.  A body that repeats a
    name is typed as Spark's JSON reader does it.
    """
    text = value.cast("string")
    utf8 = F.when(F.is_valid_utf8(text), text)
    # The reader stops after the first object, so what follows a body would go
    # unseen.  Between a bracket and a mark of our own, it breaks the array.
    marked = F.concat(F.lit("["), utf8, F.lit(f',{{"{MARK}":true}}]'))
    fields = T.StructType.fromDDL(ddl)
    schema = T.ArrayType(T.StructType.fromDDL(ddl).add(MARK, T.BooleanType()))
    parsed = F.from_json(marked, schema, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true",
                                          "allowSingleQuotes": "false"})
    whole = F.filter(F.array(parsed), lambda p: (F.size(p) == 2) & p[1][MARK])
    return F.get(F.transform(whole, lambda p: _strict_fields(p[0], text, fields)), F.lit(0))
