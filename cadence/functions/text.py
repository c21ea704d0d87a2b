"""Bytes, text and JSON helpers for message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def utf8_text(value: Column) -> Column:
    """Binary as UTF-8 text; null when the bytes are not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def utf8_bytes(text: Column) -> Column:
    """Text as UTF-8 bytes."""
    return text.cast("binary")


# Strict JSON: no single-quoted strings, no bare NaN or Infinity.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object (read as a map, any values)."""
    as_map = F.from_json(text, T.MapType(T.StringType(), T.StringType()), STRICT_JSON)
    return F.coalesce(as_map.isNotNull(), F.lit(False))


# The array element that follows the text in `is_json`.
_AFTER_TEXT = "\x01"


def is_json(text: Column) -> Column:
    """True when the whole text is one JSON value, repeated keys allowed.

    Spark's readers stop after the first value and ignore what follows. Here
    the text is read as the only element of an array, and as the first of two,
    so anything after the value breaks an array or changes its length.
    """
    strings = T.ArrayType(T.StringType())
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), strings, STRICT_JSON)
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',"\\u0001"]')), strings, STRICT_JSON)
    return F.coalesce((F.size(alone) == 1) & (F.size(both) == 2) & (both[1] == F.lit(_AFTER_TEXT)), F.lit(False))


def ends_with_its_object(text: Column) -> Column:
    """True when nothing follows the object that a reader found at the start of the text.

    An object whose only closing brace is the last character ends there, so
    most texts are not read again.
    """
    return F.when(F.instr(text, "}") == F.length(text), F.lit(True)).otherwise(is_json(text))


def json_document(text: Column) -> Column:
    """The text as a VARIANT; null when it isn't one JSON value.

    Of a repeated key, the last value counts, given the session settings of `use_utc`.
    """
    document = F.try_parse_json(text)
    return F.when(document.isNotNull() & ends_with_its_object(text), document)


def first_present(*cols: Column) -> Column:
    """First value that is neither null nor the empty string."""
    return F.coalesce(*[F.when(c != F.lit(""), c) for c in cols])


def first_present_number(*cols: Column) -> Column:
    """First value that is neither null nor 0."""
    return F.coalesce(*[F.when(c != F.lit(0), c) for c in cols])
