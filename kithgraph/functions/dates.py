"""Birth dates, ages and UTC calendar arithmetic that ignores the session's time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_from_unix_date,
    datediff,
    get,
    lit,
    make_date,
    pmod,
    regexp_extract,
    split,
    timestamp_micros,
    unix_micros,
)

# Matches month/day/year with optional padding. Any text after the year is ignored.
DOB_PATTERN = r"^\s*(\d{1,4}/\d{1,4}/\d{1,4})(?!\d)"

# Ages count whole 365-day years, so they increment a few days before the birthday.
DAYS_PER_YEAR = 365

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def is_parseable_dob(dob_col: str) -> Column:
    """Check whether :func:`birth_date` can parse the value. Much cheaper than parsing it."""
    return col(dob_col).rlike(DOB_PATTERN)


def birth_date(dob_col: str) -> Column:
    """Parse a date of birth, or return null. Overflow rolls over: 2/30/2000 becomes 1 March."""
    parts = split(regexp_extract(dob_col, DOB_PATTERN, 1), "/").try_cast("array<int>")
    month, day, year = (get(parts, index) for index in range(3))
    year_start = make_date(year, lit(1), lit(1))
    return date_add(add_months(year_start, month - 1), day - 1)


def age_on(as_of: date, date_of_birth: Column | str) -> Column:
    """Return the age on ``as_of`` in whole years, truncated toward zero."""
    return (datediff(lit(as_of), date_of_birth) / DAYS_PER_YEAR).cast("long")


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its UTC-aligned ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(interval))))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        (unix_micros(floor_time(timestamp, DAY)) / micros(DAY)).cast("int")
    )
