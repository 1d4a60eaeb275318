"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lower, lpad, octet_length

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def byte_count(text: Column | str) -> Column:
    """Return the length of the text in UTF-8 bytes, or 0 for null."""
    return octet_length(null_to_empty(text)).cast("long")


def to_hex(number: Column | str) -> Column:
    """Format a 64-bit long as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(number)), 16, "0")


def bit_mask(bits: int) -> Column:
    """Convert an unsigned 64-bit mask to a signed long literal."""
    return lit(bits - (bits >> 63 << 64)).cast("long")
