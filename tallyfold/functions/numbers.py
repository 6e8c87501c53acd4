"""Numeric parsing and arithmetic that return null on invalid input, regardless of ANSI mode."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, regexp_replace, try_divide, when

INTEGER = r"[+-]?[0-9]++"
DECIMAL = rf"{INTEGER}(?:\.[0-9]++)?(?:[eE]{INTEGER})?"


def parse_integer(text: Column, data_type: str = "int", padded: bool = False) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``, or null if invalid or out of range.

    With ``padded``, surrounding whitespace is allowed. The pattern is checked first because a
    cast alone also accepts control characters and incurs exception overhead on each invalid value.
    """
    padding = r"\s*+" if padded else ""
    return when(
        text.rlike(rf"\A{padding}{INTEGER}{padding}\z"), text.try_cast(data_type)
    )


def parse_whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse an integer, allowing padding and a zero fractional part (``3.0`` but not ``2.9``)."""
    return parse_integer(
        regexp_replace(text, r"\.0*+\s*+\z", ""), data_type, padded=True
    )


def is_decimal(text: Column) -> Column:
    """Check for an integer with an optional fraction and exponent, rejecting ``NaN`` and ``1d``."""
    return text.rlike(rf"\A{DECIMAL}\z")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for invalid input."""
    return when(is_decimal(text), text.try_cast("double"))


def finite_or_null(number: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = number.cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(value) < float("inf"), value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if ``denominator`` is 0."""
    return try_divide(numerator, denominator)


def percent(value: Column, total: Column) -> Column:
    """Return ``value`` as a percentage of ``total``, or null if ``total`` is 0."""
    return ratio(value * 100.0, total)


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + exp(-margin))


def not_in(value: Column, excluded: Sequence) -> Column:
    """Check that ``value`` is not in ``excluded``. Unlike SQL ``NOT IN``, this is true for null."""
    return value.isNull() | ~value.isin(*excluded)
