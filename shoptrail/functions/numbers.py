"""Numeric column helpers for flags, rates and missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, try_divide, try_multiply, when

# Matches an ASCII decimal number with an optional sign, decimal point and exponent.
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or null if the denominator is 0.

    Equivalent fractions produce identical results.
    """
    return try_divide(try_multiply(lit(100.0), numerator), denominator)


def nan_to_null(col: Column | str) -> Column:
    """Replace NaN with null so that Spark aggregates do not count or propagate it."""
    return nanvl(col, lit(None))


def finite_or_null(col: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(F.abs(col) < float("inf"), col)


def parse_decimal(col: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite.

    A plain cast would also accept Java literals such as ``1d`` and ``0x1p3``.
    """
    return when(col.rlike(_DECIMAL_PATTERN), finite_or_null(col.try_cast("double")))
