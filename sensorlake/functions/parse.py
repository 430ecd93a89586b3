"""Parsing of the raw text fields that sensors send.

Every parser is a pure Column expression (regular expression gate plus a
built-in cast), so it stays inside whole-stage code generation and never
raises on bad text: anything that does not match the accepted grammar is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space (space, tab, line breaks, form feed, vertical tab)
# is ignored in every field.
_WHITE_SPACE = " \t\n\r\f\u000b"

# An optional sign and ASCII digits; leading zeros allowed.
SENSOR_ID_PATTERN = r"^[+-]?[0-9]+$"

# A decimal number with optional sign, fraction and exponent, or NaN or
# Infinity in any case.
VALUE_PATTERN = (
    r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:nan)|[+-]?(?i:infinity))$"
)

# yyyy-MM-dd, optionally followed by a space or T and HH:mm:ss with an
# optional fraction of 1 to 6 digits.
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?$"
)

# How most texts look. They go straight to the cast, as trimming and the full
# patterns above take several times as long.
PLAIN_ID = r"^[0-9]{1,9}\z"
PLAIN_VALUE = r"^-?[0-9]{1,9}(?:\.[0-9]{1,9})?\z"
PLAIN_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space of any kind, not only spaces."""
    return F.trim(_col(c), F.lit(_WHITE_SPACE))


def parse_sensor_id(c: Column | str) -> Column:
    """Text to a 32-bit integer id; fractions, overflow and junk become null."""
    t = strip_space(c)
    plain = _col(c).rlike(PLAIN_ID)
    return F.when(plain, _col(c).try_cast("int")).when(t.rlike(SENSOR_ID_PATTERN), t.try_cast("int"))


def parse_value(c: Column | str) -> Column:
    """Text to the nearest 32-bit float; NaN and Infinity are accepted in any case."""
    t = strip_space(c)
    plain = _col(c).rlike(PLAIN_VALUE)
    return F.when(plain, _col(c).try_cast("float")).when(t.rlike(VALUE_PATTERN), t.try_cast("float"))


def parse_timestamp(c: Column | str) -> Column:
    """Text to a UTC instant; impossible dates and other text become null.

    A date alone means midnight. The strict pattern gates the text first;
    Spark's own string-to-timestamp cast then checks that the date and time
    exist, and the appended ``Z`` pins the result to UTC whatever the
    session time zone is.
    """
    t = strip_space(c)
    full = F.when(F.length(t) == 10, F.concat(t, F.lit(" 00:00:00"))).otherwise(t)

    def instant(text: Column) -> Column:
        return F.concat(text, F.lit("Z")).try_cast("timestamp")

    return F.when(_col(c).rlike(PLAIN_TIMESTAMP), instant(_col(c))).when(t.rlike(TIMESTAMP_PATTERN), instant(full))


def is_finite(c: Column | str) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
