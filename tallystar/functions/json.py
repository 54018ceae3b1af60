"""JSON helpers on Spark's VARIANT type, evaluated in the JVM.

``try_parse_json`` stops after the first JSON value and ignores trailing text,
so a body is validated by parsing it inside an array with a sentinel last
element: ``[<body>,"\\u0000eob\\u0000"]``. The body is one complete JSON value
(white space around it allowed) exactly when that text parses to a two-element
array ending in the sentinel, short of a body that itself embeds a string equal
to the sentinel followed by ``]``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTINEL = "\u0000eob\u0000"
_SENTINEL_JSON = '"\\u0000eob\\u0000"'

# A JSON value or text that is an optionally signed integer once white space is trimmed.
INTEGER_TEXT = r"^\s*([+-]?\d+)\s*$"

# All digits of any double, without an exponent.
PLAIN_DECIMAL = "0." + "#" * 340


def wrapped_document(body: Column) -> Column:
    """``array<variant>`` of ``[body, sentinel]``, NULL when the wrapper does not parse."""
    text = F.concat(F.lit("["), body, F.lit("," + _SENTINEL_JSON + "]"))
    return F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")


def is_complete_json(wrapped: Column) -> Column:
    """True when the wrapped body was exactly one complete JSON value."""
    last = F.try_variant_get(F.element_at(wrapped, 2), "$", "string")
    return F.coalesce((F.size(wrapped) == 2) & (last == F.lit(SENTINEL)), F.lit(False))


def document(wrapped: Column) -> Column:
    """The body's JSON value as a variant."""
    return F.element_at(wrapped, 1)


def content_array(doc: Column, path: str = "$.data.content") -> Column:
    """The record array at ``path``; NULL when missing, null or not an array."""
    return F.try_variant_get(doc, path, "array<variant>")


def fields(rec: Column, names: Sequence[str]) -> Column:
    """A struct of the named top-level fields of a record, as variants read in one pass; NULL unless it is an object."""
    quoted = ("`" + name.replace("`", "``") + "`" for name in names)
    return F.try_variant_get(rec, "$", f"struct<{', '.join(f'{name}: variant' for name in quoted)}>")


def value_text(value: Column) -> Column:
    """A variant as text.

    JSON strings come back unchanged, numbers as plain decimal text (integer
    text when integral), booleans as ``true``/``false``; absent or null fields
    are NULL.
    """
    text = F.try_variant_get(value, "$", "string")
    # Only doubles print like this, or strings that look like one.
    printed_double = text.rlike(r"^-?\d+\.(0$|\d+E)") & (F.schema_of_variant(value) != F.lit("STRING"))
    return F.when(printed_double, F.call_function("format_number", text.try_cast("double"), F.lit(PLAIN_DECIMAL))).otherwise(text)


def field_text(rec: Column, path: str) -> Column:
    """The field of a record at ``path`` as text (see :func:`value_text`)."""
    return value_text(F.try_variant_get(rec, path, "variant"))


def integer_value(text: Column) -> Column:
    """bigint of an optionally signed integer text (white space trimmed), else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), F.regexp_extract(text, INTEGER_TEXT, 1).try_cast("bigint"))


def is_integer_text(text: Column) -> Column:
    return text.rlike(INTEGER_TEXT)


def is_fractional_number(value: Column) -> Column:
    """True when the value is a JSON number written with a fraction or an exponent.

    ``3.0`` and ``1e3`` print as integers but are not JSON integers. The
    VARIANT type keeps the difference: integer tokens become BIGINT (or, past
    the long range, a DECIMAL of 19 or more digits with scale 0), other
    numbers DOUBLE or a narrower DECIMAL.
    """
    kind = F.schema_of_variant(value)
    return F.coalesce(kind.rlike(r"^(DOUBLE|FLOAT|DECIMAL\((\d|1[0-8]),|DECIMAL\(\d+,[1-9])"), F.lit(False))
