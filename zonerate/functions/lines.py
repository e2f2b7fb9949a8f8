"""The match line grammar as column expressions.

A match line is nine comma-separated fields with no quoting:

    matching_id, request_id, request_latitude, request_longitude,
    driver_id, driver_latitude, driver_longitude, match, computed_at

Trailing empty fields are dropped before counting (as Java's
``String.split``). Coordinates are decimal numbers with optional blanks
around; the flag is ``true``/``false`` in any case; the time is an optional
sign and digits within 64 bits. Ids are kept exactly, empty ones included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_NAMES = [
    "matching_id", "request_id", "request_latitude", "request_longitude",
    "driver_id", "driver_latitude", "driver_longitude", "match", "computed_at",
]
# Patterns end in \z, as $ would let a line break follow.
COORDINATE_FIELDS = [3, 4, 6, 7]          # 1-based positions of the numbers
DECIMAL = r"^\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*\z"
INTEGER = r"^[+-]?\d+\z"
FLAG = r"(?i)^(true|false)\z"

# Reasons for a rejected line, in the order they are checked.
REASONS = ["field_count", "bad_number", "bad_flag", "bad_time"]

DECODED_COLUMNS = [
    "matching_id", "request_id", "request_latitude", "request_longitude",
    "driver_id", "driver_latitude", "driver_longitude", "is_match", "computed_at",
]


def split_fields(value: Column) -> Column:
    """Fields of a line: split at every comma, trailing empty fields dropped."""
    return F.split(F.regexp_replace(value, r",+\z", ""), ",", -1)


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i - 1)


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def line_reason(value: Column) -> Column:
    """First grammar rule the line breaks, or null for a valid line."""
    return fields_reason(split_fields(value), value.isNull())


def fields_reason(f: Column, value_is_null: Column) -> Column:
    """``line_reason`` from an already split field array."""
    numbers_ok = None
    for i in COORDINATE_FIELDS:
        ok = _field(f, i).rlike(DECIMAL)
        numbers_ok = ok if numbers_ok is None else (numbers_ok & ok)
    time_ok = _field(f, 9).rlike(INTEGER) & _strip(_field(f, 9)).try_cast("bigint").isNotNull()
    return (
        F.when(value_is_null | (F.size(f) != 9), F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when(~_field(f, 8).rlike(FLAG), F.lit("bad_flag"))
        .when(~time_ok, F.lit("bad_time"))
    )


def decoded_fields(value: Column) -> list[Column]:
    """Typed fields of a line (meaningful only where ``line_reason`` is null)."""
    return typed_fields(split_fields(value))


def typed_fields(f: Column) -> list[Column]:
    """``decoded_fields`` from an already split field array."""
    return [
        _field(f, 1).alias("matching_id"),
        _field(f, 2).alias("request_id"),
        _strip(_field(f, 3)).try_cast("double").alias("request_latitude"),
        _strip(_field(f, 4)).try_cast("double").alias("request_longitude"),
        _field(f, 5).alias("driver_id"),
        _strip(_field(f, 6)).try_cast("double").alias("driver_latitude"),
        _strip(_field(f, 7)).try_cast("double").alias("driver_longitude"),
        (F.lower(_field(f, 8)) == "true").alias("is_match"),
        _strip(_field(f, 9)).try_cast("bigint").alias("computed_at"),
    ]


def body_lines(body: Column) -> Column:
    """Lines of an object body: split at line feeds, one carriage return
    ending a line removed, a final line feed starting no extra line, an
    empty body giving no lines."""
    stripped = F.regexp_replace(body, r"\n\z", "")
    lines = F.transform(F.split(stripped, "\n", -1), lambda s: F.regexp_replace(s, r"\r\z", ""))
    return F.when(body.isNull() | (body == ""), F.array().cast("array<string>")).otherwise(lines)


def line_tick(value: Column) -> Column:
    """The computed_at field of a line as bigint (null when unparsable)."""
    return _strip(_field(split_fields(value), 9)).try_cast("bigint")


def fields_tick(f: Column) -> Column:
    """The computed_at field of a split line as bigint (null when unparsable)."""
    return _strip(_field(f, 9)).try_cast("bigint")
