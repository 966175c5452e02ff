"""Numeric parsing for untrusted strings. These functions never raise, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which also accepts 'NaN', 'inf', '0x1p3' and '4d'.
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_FIXED_POINT_PATTERN = r"\A *+[+-]?\d++(?:\.\d*+)? *+\z"


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Referencing the column twice in the condition also triggers subexpression elimination.
    return F.when(number - number == 0, number)


def finite_or_zero(number: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return finite(number).otherwise(0.0)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    return F.when(~F.isnan(number), number)


def decimal_number(text: Column) -> Column:
    """Parse a finite double, allowing an exponent and surrounding spaces; null if invalid."""
    return finite(F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def decimal_or_zero(text: Column) -> Column:
    """Parse a string with ``decimal_number``, defaulting to 0 if invalid."""
    return F.coalesce(decimal_number(text), F.lit(0.0))


def whole_number(text: Column, kind: str = "bigint") -> Column:
    """Parse an optionally signed integer; null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(kind))


def truncated_or_zero(text: Column, kind: str = "bigint") -> Column:
    """Parse a decimal string and truncate it towards zero; 0 if invalid or out of range."""
    # Cast the integer part directly, since a double loses precision beyond 2**53.
    integer_part = F.substring_index(text, ".", 1)
    number = text.try_cast("double")
    truncated = F.when(
        text.rlike(_FIXED_POINT_PATTERN), integer_part.try_cast(kind)
    ).when(
        text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < 2.0**63), number.try_cast(kind)
    )
    return F.coalesce(truncated, F.lit(0).cast(kind))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
