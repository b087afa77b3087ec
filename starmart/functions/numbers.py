"""Numeric parsing for string columns.

Spark's casts are too permissive (`1d`, `nan`, `Infinity`, hexadecimal, tabs) and incur the cost of
an exception for each rejected value. Each parser therefore validates the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    log1p,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    signum,
    try_divide,
    when,
)

INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# Fast path: these formats cover nearly all values and are safe to cast directly.
PLAIN_INTEGER_PATTERN = r"\A[0-9]{1,9}+\z"
PLAIN_NUMBER_PATTERN = r"\A-?+[0-9]{1,38}+(?:\.[0-9]{1,38}+)?+\z"

# A number with a longer exponent either overflows every type or is negligibly small.
EXPONENT_DIGITS = 18


def is_integer(text: Column) -> Column:
    """Check whether `text` is ASCII digits, allowing a sign and surrounding spaces."""
    return text.rlike(INTEGER_PATTERN)


def is_number(text: Column) -> Column:
    """Check for an ASCII decimal literal, allowing a sign, an exponent and surrounding spaces."""
    return text.rlike(NUMBER_PATTERN)


def strip_currency(text: Column) -> Column:
    """Remove every dollar sign and comma."""
    return replace(replace(text, lit("$")), lit(","))


def extract_sign(number: Column) -> Column:
    """Return the minus sign of a decimal literal, or an empty string if it has none."""
    return regexp_extract(number, r"\A *(-?)", 1)


def extract_mantissa_digits(number: Column) -> Column:
    """Return the mantissa digits of a decimal literal, without the sign or decimal point."""
    return regexp_replace(number, "[eE].*|[^0-9]", "")


def last_digit_exponent(number: Column) -> Column:
    """Return the base-10 exponent of the last mantissa digit, or null if it is too large."""
    exponent = regexp_extract(number, "[eE]([+-]?[0-9]+)", 1)
    fallback = when(exponent == "", 0).when(
        exponent.startswith("-"), -(10**EXPONENT_DIGITS)
    )
    parsed_exponent = when(exponent != "", exponent).try_cast(
        f"decimal({EXPONENT_DIGITS},0)"
    )
    scale = length(regexp_extract(number, r"\.([0-9]*)", 1))
    return coalesce(parsed_exponent.cast("bigint"), fallback) - scale


def parse_integer(text: Column, dtype: str = "int") -> Column:
    """Parse an optionally signed integer as `dtype`; null if malformed or out of range."""
    return when(is_integer(text), text).try_cast(dtype)


def parse_decimal(text: Column, dtype: str) -> Column:
    """Parse a number as decimal `dtype` with HALF_UP rounding; null if malformed or too large."""
    # Rescaling a value like 1e-999999999 would stall the task, so handle extremes before casting.
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = when(magnitude < 1e-40, "0").when(magnitude < 1e40, text)
    is_plain = text.rlike(PLAIN_NUMBER_PATTERN)
    return when(is_plain, text).when(is_number(text), bounded_text).try_cast(dtype)


def parse_double(text: Column) -> Column:
    """Parse a number as a double; null if malformed or not finite."""
    value = when(is_number(text), text).try_cast("double")
    return when(F.abs(value) < float("inf"), value)


def parse_truncated_int(text: Column) -> Column:
    """Parse as int, truncating toward zero (`2001.0` is 2001); null if malformed or on overflow."""
    digits = extract_mantissa_digits(text)
    exponent = last_digit_exponent(text)
    # A cast would round, so truncate the string instead. Eleven zeros overflow any int.
    int_length = greatest(length(digits) + least(exponent, lit(11)), lit(0)).cast("int")
    int_part = concat(extract_sign(text), lit("0"), rpad(digits, int_length, "0"))
    is_plain = text.rlike(PLAIN_INTEGER_PATTERN)
    return when(is_plain, text).when(is_number(text), int_part).try_cast("int")


def narrow_decimal(amount: Column, dtype: str) -> Column:
    """Downcast a decimal to `dtype` with HALF_UP rounding; null on overflow."""
    is_integral = not dtype.startswith("decimal")
    return (F.round(amount) if is_integral else amount).try_cast(dtype)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide in double precision; null if either operand is null or `divisor` is zero."""
    dividend, divisor = (
        F.col(col) if isinstance(col, str) else col for col in (dividend, divisor)
    )
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def signed_log(value: Column) -> Column:
    """Compute `sign(x) * ln(1 + |x|)`, which compresses long tails on both sides of zero."""
    value = value.cast("double")
    return signum(value) * log1p(F.abs(value))
