"""Rounding, scaling and sum expressions that do not raise on NaN, overflow or division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when, zeroifnull

from viewloom.functions import ColumnOrName, column

_INT64_LIMIT = 2.0**63


def nearest_integer(number: ColumnOrName) -> Column:
    """Round a double to a long, with ties away from zero. Return null for NaN or on overflow."""
    number = column(number)
    truncated = number.cast("long")
    in_range = (number >= -_INT64_LIMIT) & (number < _INT64_LIMIT)
    return when(in_range, truncated + ((number - truncated) * 2).cast("long"))


def rounded_quotient(
    dividend: ColumnOrName, divisor: ColumnOrName, scale: int
) -> Column:
    """Divide two integers and round to ``scale`` decimal places, with ties away from zero.

    Division by zero returns null. Uses decimals because a double can fall just below an exact tie.
    """
    quotient = try_divide(
        column(dividend).cast("decimal(19, 0)"), column(divisor).cast("decimal(24, 0)")
    )
    return F.round(quotient, scale).cast("double")


def min_max_scale(value: ColumnOrName, min_value: Column, max_value: Column) -> Column:
    """Scale a value to [0, 1] using the given bounds. Return 0 if the bounds are equal."""
    min_value = min_value.cast("double")
    return coalesce(
        try_divide(column(value) - min_value, max_value - min_value), lit(0.0)
    )


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum integers as decimals to avoid overflow. Return 0 if there are no values."""
    return zeroifnull(F.sum(column(amount).cast("decimal(20, 0)")))


def total(amount: ColumnOrName) -> Column:
    """Sum integers as a long. Return 0 for no values, and null only if the final sum overflows."""
    return exact_sum(amount).try_cast("long")
