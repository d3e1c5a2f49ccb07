"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestamp_diff`` are avoided because they convert through the
session time zone and shift timestamps that fall in a daylight saving time gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    hour,
    lit,
    make_dt_interval,
    to_date,
    try_subtract,
    weekday,
    when,
)

from shoptrail.functions.numbers import flag

# Weekday names, in the order of Spark's weekday().
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_timestamp(col: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string, returning null if it is not a valid timestamp."""
    return when(col.rlike(_TIMESTAMP_PATTERN), col.try_cast("timestamp_ntz"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from start to end in fractional seconds."""
    return try_subtract(end, start).cast("decimal(18,6)").cast("double")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of the hour."""
    midnight = to_date(timestamp).cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(timestamp))


def is_weekend(timestamp: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, or 0 for other days and null timestamps."""
    return flag(weekday(timestamp) >= WEEKDAYS.index("Sat"))


def calendar_fields(timestamp: Column | str) -> dict[str, Column]:
    """Return hour, day of month, weekday (Monday is 0) and weekend flag, keyed by column name."""
    return {
        "hour": hour(timestamp),
        "day": dayofmonth(timestamp),
        "day_of_week": weekday(timestamp),
        "is_weekend": is_weekend(timestamp),
    }
