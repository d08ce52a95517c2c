"""Scalar conversions shared by decoding, statistics and payloads.

All helpers build JVM-side Column expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampType,
)

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer as text: optional minus, digits only.
INTEGER_TEXT = r"^-?[0-9]+$"
# How a very large or small double prints: sign, first digit, other digits, exponent.
SCIENTIFIC_TEXT = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


def is_numeric_type(dt: DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def decimal_text_to_double(c: Column) -> Column:
    """Trim text and read it as a decimal number; anything else (NaN, words, blanks) is null."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def finite_or_null(c: Column) -> Column:
    """Replace NaN and infinities by null."""
    d = c.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def number_text(c: Column) -> Column:
    """Shortest decimal text of a number, never in scientific form, without a trailing '.0' (78, 33.75, 0.0005)."""
    d = c.cast("double")
    text = d.cast("string")
    sign, first, rest, exponent = [F.regexp_extract(text, SCIENTIFIC_TEXT, k) for k in (1, 2, 3, 4)]
    digits = F.regexp_replace(F.concat(first, rest), "0+$", "")
    point = exponent.try_cast("int") + 1  # digits before the decimal point
    plain = F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)).when(
        point >= F.length(digits), F.rpad(digits, point, "0")).otherwise(
        F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits))))
    return F.when(d == 0, F.lit("0")).when(text.contains("E"), F.concat(sign, plain)).otherwise(
        F.regexp_replace(text, r"\.0$", ""))


def text_form(c: Column, dt: DataType) -> Column:
    """The text form of a value: text as it is; numbers in shortest decimal form."""
    if isinstance(dt, StringType):
        return c
    if isinstance(dt, (ByteType, ShortType, IntegerType, LongType)):
        return c.cast("string")
    if is_numeric_type(dt):
        return number_text(c)
    if isinstance(dt, TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def measure_of(c: Column, dt: DataType) -> Column:
    """Read a value as a measure: numbers as they are, text trimmed and read as a decimal number."""
    if is_numeric_type(dt):
        return finite_or_null(c)
    if isinstance(dt, StringType):
        return finite_or_null(decimal_text_to_double(c))
    return F.lit(None).cast("double")


def json_text_array(cols: list[Column]) -> Column:
    """JSON array text of string values, without white space, nulls kept as JSON null."""
    if not cols:
        return F.lit("[]")
    return F.to_json(F.array(*[c.cast("string") for c in cols]))
