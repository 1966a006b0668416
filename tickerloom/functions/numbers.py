"""Number formatting and safe arithmetic that tolerates nulls, division by zero and overflow."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_number,
    lit,
    try_add,
    try_divide,
    try_subtract,
    when,
)

# Prices are quoted in thousands of dong.
DONG_PER_PRICE_UNIT = 1000


def _nulls_to_zero(columns: tuple[Column | str, ...]) -> list[Column]:
    if not columns:
        raise ValueError("Give at least one column.")
    return [coalesce(column, lit(0)) for column in columns]


def safe_add(*columns: Column | str) -> Column:
    """Sum ``columns``, treating nulls as 0. Return null on overflow."""
    return reduce(try_add, _nulls_to_zero(columns))


def safe_subtract(*columns: Column | str) -> Column:
    """Subtract the remaining columns from the first, treating nulls as 0. Return null on overflow."""
    return reduce(try_subtract, _nulls_to_zero(columns))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def percent_change(before: Column, after: Column) -> Column:
    """Return the signed percentage change from ``before`` to ``after``, or null if ``before`` is 0."""
    return safe_divide(after - before, before) * 100


def width_bucket(
    value: Column, low: Column | float, high: Column | float, num_buckets: Column | int
) -> Column:
    """Return the 1-based index of the equal-width bucket containing ``value``.

    Lower bounds are inclusive. Values below ``low`` return 0; values at or above ``high`` return ``num_buckets + 1``.
    """
    return F.width_bucket(value, lit(low), lit(high), lit(num_buckets))


def two_decimals(value: Column) -> Column:
    """Format with two decimal places and no thousands separators, using half-even rounding on the exact value."""
    return call_function("format_number", value, lit("0.00"))


def in_dong(price: Column) -> Column:
    """Convert a quoted price to dong."""
    return price * DONG_PER_PRICE_UNIT


def format_price(price: Column) -> Column:
    """Format a quoted price in dong, e.g. ``72,250 ₫``."""
    return concat(format_number(in_dong(price), 0), lit(" ₫"))


def format_volume(shares: Column) -> Column:
    """Format a share count, e.g. ``1,200 CP``."""
    return concat(format_number(shares, 0), lit(" CP"))


def format_change(percent: Column) -> Column:
    """Format a percentage change, e.g. ``+1.25%``, using the sign of the unrounded value."""
    return concat(
        when(percent < 0, "-").otherwise("+"), two_decimals(F.abs(percent)), lit("%")
    )
