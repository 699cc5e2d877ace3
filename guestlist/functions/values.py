"""Strict parsing of ids, numbers and RSVP responses.

Spark's casts accept padding, suffixes and words such as ``inf``, so strings are validated by regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator for ``withColumn``, so it is evaluated only once.

    Spark would otherwise inline the whole expression into every downstream filter on the column.
    """
    return F.explode(F.array(expr))


def is_non_empty(col_name: str) -> Column:
    """Check that an id column is neither null nor empty."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def null_if_empty(col_name: str) -> Column:
    """Replace empty strings with null."""
    return F.when(F.col(col_name) != "", F.col(col_name))


def parse_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse an optionally signed integer as ``sql_type``, returning null on invalid input or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double, returning null on invalid input."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def nan_if_null(number: Column) -> Column:
    """Replace null with NaN."""
    return F.coalesce(number, F.lit(float("nan")))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 hash of ``text``, used as a compact shuffle key for long strings."""
    return F.unhex(F.sha2(text, 256))


def expected_attendees() -> Column:
    """Return an RSVP's attendee count: the member plus their guests for a yes response, otherwise zero."""
    party_size = 1 + F.greatest(F.col("guests").cast("bigint"), F.lit(0))
    return F.when(F.col("response") == "yes", party_size).otherwise(0)
