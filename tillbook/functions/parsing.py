"""Strict date and number parsers. Malformed values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, when
from pyspark.sql.types import DecimalType

# Spark's casts also accept values such as "2026-7-1", "1e3" or "NaN", so validate the format
# first. "\z" is used because "$" would allow a trailing line separator.
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def is_plain_decimal(text: Column) -> Column:
    """Return whether space-trimmed text is an optional sign, digits and an optional fraction."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, rejecting values with a fractional part."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_truncated(text: Column) -> Column:
    """Parse a plain decimal and truncate it to a 64-bit integer, so "2.7" becomes 2."""
    return when(
        is_plain_decimal(text), substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse a plain decimal as ``decimal_type``, rounding ties away from zero."""
    return when(is_plain_decimal(text), text.try_cast(decimal_type))


def finite(number: Column) -> Column:
    """Replace NaN and infinite doubles with null."""
    return when(F.abs(number) < float("inf"), number)
