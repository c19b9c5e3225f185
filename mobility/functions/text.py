"""Strict parsers for user input and text exported by other systems.

Spark's casts are lenient (``5.0`` is an integer, ``2024-1`` a date, ``3d`` a double), so each
parser validates the format first. Malformed input returns null instead of raising an error.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, nullif, trim, when

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_DATE_PATTERN = _YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"
_INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
_DECIMAL_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"


def is_null_or_empty(text: Column) -> Column:
    """Check for a null or empty string. Whitespace-only strings do not count as empty."""
    return text.isNull() | (text == "")


def parse_whole_number(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces.

    Returns a double so that input of any length is accepted.
    """
    return when(_is_full_match(text, _INTEGER_PATTERN), text).try_cast("double")


def parse_decimal(text: Column, kind: str = "double") -> Column:
    """Parse a decimal string to the nearest ``double`` or ``float``, or null if out of range."""
    number = when(_is_full_match(text, _DECIMAL_PATTERN), text).try_cast(kind)
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def parse_compact_date(text: Column) -> Column:
    """Parse a valid date in ``yyyyMMdd`` format (exactly eight digits)."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(_is_full_match(text, _YEAR_PATTERN + "[0-9]{4}"), iso_date).try_cast(
        "date"
    )


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring any suffix after a space or ``T``."""
    trimmed = trim(text)
    return when(
        _is_full_match(trimmed, _DATE_PATTERN + "(?:[ T].+)?"), trimmed.substr(1, 10)
    ).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a ``timestamp_ntz``."""
    trimmed = trim(text)
    pattern = _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return when(_is_full_match(trimmed, pattern), trimmed).try_cast("timestamp_ntz")


def _is_full_match(text: Column, pattern: str) -> Column:
    # Unlike $, the \z anchor does not match before a trailing newline.
    return text.rlike(rf"(?s)\A{pattern}\z")
