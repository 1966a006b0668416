"""Date parsing and formatting. Unparseable strings return null, and no time zone conversion is applied."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    format_string,
    hour,
    lit,
    minute,
    regexp_replace,
    timestamp_add,
    trim,
    when,
)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_TIMESTAMP_PATTERN = (
    rf"^{_YEAR_PATTERN}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{{1,6}})?)?)?\z"
)
_DAY_MONTH_YEAR_PATTERN = rf"^(\d\d?)/(\d\d?)/({_YEAR_PATTERN})\z"

TIME_UNITS = ("second", "minute", "hour", "day", "week", "month", "quarter", "year")


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive ``datetime`` to ``timestamp_ntz``. Plain ``lit`` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by ``T`` or a space and a time of day."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(_ISO_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz")
    )


def parse_day_month_year(text: Column) -> Column:
    """Parse a day/month/year date such as ``5/1/2015`` or ``05/01/2015``."""
    trimmed = trim(text)
    year_first = regexp_replace(trimmed, _DAY_MONTH_YEAR_PATTERN, "$3-$2-$1")
    return when(trimmed.rlike(_DAY_MONTH_YEAR_PATTERN), year_first.try_cast("date"))


def format_date(date_col: Column) -> Column:
    """Format a date as ``dd/MM/yyyy``."""
    return date_format(date_col.cast("date"), "dd/MM/yyyy")


def format_minute(time: Column) -> Column:
    """Format a timestamp as ``dd/MM/yyyy HH:mm``.

    ``date_format`` alone would convert through the session time zone and shift times in a daylight saving gap.
    """
    return concat(
        format_date(time), format_string(" %02d:%02d", hour(time), minute(time))
    )


def add_interval(time: Column, amount: Column | int, unit: str) -> Column:
    """Add ``amount`` calendar units to ``time`` and return a ``timestamp_ntz``."""
    if unit not in TIME_UNITS:
        raise ValueError(
            f"Unknown time unit {unit!r}; choose one of {', '.join(TIME_UNITS)}."
        )
    return timestamp_add(unit, lit(amount), time.cast("timestamp_ntz"))
