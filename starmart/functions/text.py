"""String cleaning for boolean flags, categories, missing-value tokens and column headers."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    rpad,
    translate,
    trim,
    when,
)

# Accepted values for boolean warehouse columns (case-insensitive).
TRUE_VALUES = ("yes", "y", "true", "t", "1")
FALSE_VALUES = ("no", "n", "false", "f", "0")

# A header such as "Recipients Q3" names a metric and the quarter it was measured in.
QUARTER_PATTERN = r"Q([0-9]+)"
QUARTER_SUFFIX_PATTERN = r" Q[0-9]+"


def map_values(text: Column, mapping: Mapping[str, object]) -> Column:
    """Map values by exact match against `mapping`; unmatched values become null."""
    return coalesce(
        *(when(text == source, target) for source, target in mapping.items())
    )


def parse_boolean(text: Column) -> Column:
    """Parse a boolean flag, ignoring case and surrounding spaces; null if unrecognized."""
    token = lower(trim(text))
    return when(token.isin(*TRUE_VALUES), True).when(token.isin(*FALSE_VALUES), False)


def is_unknown(text: Column, sentinel: str = "unknown") -> Column:
    """Check whether a category is null or exactly matches the source's missing-value sentinel."""
    return text.isNull() | (text == sentinel)


def fill_unknown(text: Column, label: str, sentinel: str = "unknown") -> Column:
    """Replace null and `sentinel` values with `label`."""
    return when(is_unknown(text, sentinel), label).otherwise(text)


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def exceeds_length(text: Column, limit: int) -> Column:
    """Check whether `text` exceeds `limit` characters, short-circuiting on its byte length."""
    return (octet_length(text) > limit) & (length(text) > limit)


def pad_to_width(text: Column, width: int) -> Column:
    """Right-pad with spaces to `width` like a CHAR column, without truncating longer values."""
    return when(length(text) < width, rpad(text, width, " ")).otherwise(text)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def fold_ascii_case(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalized_header(header: Column) -> Column:
    """Normalize a header for the cleaning rules: lowercase it and replace dots with underscores."""
    return translate(lower(header), ".", "_")


def sanitized_header(header: Column) -> Column:
    """Remove double quotes and replace dots with underscores for database use, preserving case."""
    return translate(header, '."', "_")


def extract_period(header: Column) -> Column:
    """Extract the first quarter number (which may exceed four) from a header; null if absent."""
    return empty_to_null(regexp_extract(header, QUARTER_PATTERN, 1)).try_cast("int")


def strip_period(header: Column) -> Column:
    """Return a header's metric name, without the quarter suffix or surrounding whitespace."""
    return strip_whitespace(regexp_replace(header, QUARTER_SUFFIX_PATTERN, ""))
