"""Predicates and conversions for scalar columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    greatest,
    least,
    lit,
    rint,
    unix_seconds,
    when,
)

# Stricter than a cast, which also accepts "1d", "0x1p2", "NaN" and surrounding tabs.
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

SECONDS_PER_DAY = 86_400


def is_present(text: Column) -> Column:
    """Check that a string is neither null nor empty. Whitespace-only strings count as present."""
    return text.isNotNull() & (text != "")


def is_finite(number: Column) -> Column:
    """Check that a double is not null, NaN or infinite."""
    return number.isNotNull() & (number > float("-inf")) & (number < float("inf"))


def finite_or_null(number: Column) -> Column:
    """Return the number if it is finite, otherwise null."""
    return when(is_finite(number), number)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is malformed or not finite."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def round_to_billionths(number: Column) -> Column:
    """Scale by 1e9 and round, so that floating-point noise cannot break ties in comparisons."""
    return rint(number * 1e9)


def clip(number: Column, low: float, high: float) -> Column:
    """Clip a number to the range `[low, high]`."""
    return least(greatest(number, lit(low)), lit(high))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
