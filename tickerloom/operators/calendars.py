"""Number series and date spines for gap-free reports."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, month, when, year

from tickerloom.functions.dates import add_interval, timestamp_ntz_literal

_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Generate the integers from 1 to ``upper_bound`` inclusive in a ``generated_number`` column."""
    if upper_bound <= 0:
        raise ValueError("The upper bound of a series must be positive.")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def _to_datetime(value: date) -> datetime:
    return datetime.fromisoformat(value.isoformat())


def _length(unit: str) -> timedelta:
    return timedelta(**{f"{unit}s": 1})


def _period_index(value: date, unit: str) -> int:
    """Return the index of the calendar period containing ``value``. Weeks count from 0001-01-01, a Monday."""
    if unit in _MONTHS_PER_UNIT:
        return (value.year * 12 + value.month - 1) // _MONTHS_PER_UNIT[unit]
    return (_to_datetime(value) - datetime.min) // _length(unit)


def date_spine(
    spark: SparkSession, start: date, end: date, unit: str = "day"
) -> DataFrame:
    """Generate one numbered row per ``unit`` from ``start``, excluding the calendar period containing ``end``.

    ``date_<unit>`` is a timestamp if ``start`` is a datetime or the unit is shorter than a day, and a date otherwise.
    """
    period_start = add_interval(
        timestamp_ntz_literal(start), col("generated_number") - 1, unit
    )
    if _to_datetime(end) <= _to_datetime(start):
        raise ValueError(
            f"The calendar must end after its start on {start}, not on {end}."
        )
    is_timestamp = isinstance(start, datetime) or unit in ("second", "minute", "hour")
    num_periods = max(1, _period_index(end, unit) - _period_index(start, unit))
    period_col = (period_start if is_timestamp else period_start.cast("date")).alias(
        f"date_{unit}"
    )
    return generate_series(spark, num_periods).select(period_col, "generated_number")


def period_number(timestamp: Column, start: date, unit: str = "day") -> Column:
    """Return the number of the ``date_spine`` period containing ``timestamp``, or null if it precedes ``start``."""
    start_ts = timestamp_ntz_literal(start)
    if unit in _MONTHS_PER_UNIT:
        months = (year(timestamp) - start.year) * 12 + month(timestamp) - start.month
        period_offset = floor(months / _MONTHS_PER_UNIT[unit])
        number = period_offset + (
            add_interval(start_ts, period_offset, unit) <= timestamp
        ).cast("int")
    else:
        seconds = (timestamp - start_ts).cast("interval second").cast("bigint")
        number = floor(seconds / _length(unit).total_seconds()) + 1
    return when(timestamp >= start_ts, number)
