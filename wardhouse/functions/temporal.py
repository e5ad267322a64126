"""Column expressions for dates and wall-clock times.

Timestamps are ``timestamp_ntz`` and times of day are ``HH:mm:ss`` strings. Timestamps are never
converted through the session time zone, which would shift values that fall in a daylight saving
gap. Unparseable input returns null instead of raising an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_format,
    dayofmonth,
    expr,
    hour,
    length,
    lit,
    lpad,
    minute,
    pmod,
    substring,
    substring_index,
    try_make_timestamp_ntz,
    unix_date,
    when,
)

from wardhouse.functions import ColumnOrName, as_column
from wardhouse.functions.numeric import int_div

TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_LENIENT_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"
SECONDS_PER_DAY = 86_400


def parse_packed_date(number: ColumnOrName) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` integer as a date."""
    number = as_column(number)
    midnight = [lit(0)] * 3
    year = int_div(number, 10_000)
    month = int_div(number, 100) % 100
    day = number % 100
    day_start = try_make_timestamp_ntz(year, month, day, *midnight)
    return when(number.between(10_000_000, 99_999_999), to_calendar_date(day_start))


def parse_day(text: ColumnOrName) -> Column:
    """Parse a ``yyyyMMdd`` string as a date."""
    text = as_column(text)
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def packed_seconds(number: ColumnOrName) -> Column:
    """Convert an ``HHmmss`` integer duration to seconds, e.g. 130 to 90. Hours are unbounded."""
    number = as_column(number)
    hours = int_div(number, 10_000)
    minutes = int_div(number, 100) % 100
    seconds = number % 100
    is_valid = (number >= 0) & (minutes < 60) & (seconds < 60)
    return when(is_valid, hours * 3600 + minutes * 60 + seconds)


def packed_time_to_seconds(number: ColumnOrName) -> Column:
    """Convert an ``HHmmss`` integer time of day to seconds since midnight."""
    return when(as_column(number) < 240_000, packed_seconds(number))


def packed_datetime(date_number: ColumnOrName, time_number: ColumnOrName) -> Column:
    """Combine ``yyyyMMdd`` and ``HHmmss`` integers into a timestamp."""
    return add_seconds(
        parse_packed_date(date_number), packed_time_to_seconds(time_number)
    )


def add_seconds(moment: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add seconds to a timestamp. A date is treated as midnight on that day."""
    interval = expr("INTERVAL 1 SECOND") * as_column(seconds)
    return as_column(moment).cast("timestamp_ntz") + interval


def time_of_day(text: ColumnOrName) -> Column:
    """Normalise an ``H:mm`` or ``H:mm:ss`` string to ``HH:mm:ss``."""
    text = as_column(text)
    with_seconds = when(length(text) <= 5, concat(text, lit(":00"))).otherwise(text)
    return when(text.rlike(_LENIENT_TIME_PATTERN), lpad(with_seconds, 8, "0"))


def seconds_since_midnight(time_str: ColumnOrName) -> Column:
    """Convert an ``HH:mm:ss`` string to seconds since midnight."""
    hours, minutes, seconds = (
        substring(time_str, pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    return hours * 3600 + minutes * 60 + seconds


def combine_date_time(day: ColumnOrName, time_str: ColumnOrName) -> Column:
    """Combine a date and an ``HH:mm:ss`` time into a timestamp, using midnight for a null time."""
    return add_seconds(day, coalesce(seconds_since_midnight(time_str), lit(0)))


def hours_worked(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the hours from start to end (1 to 24), wrapping at midnight and ignoring minutes."""
    start_hour, end_hour = (
        substring(col, 1, 2).try_cast("int") for col in (start, end)
    )
    return pmod(end_hour - start_hour - 1, lit(24)) + 1


def to_calendar_date(moment: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(moment).cast("date")


def is_midnight(moment: ColumnOrName) -> Column:
    """Return whether the timestamp is exactly midnight."""
    return as_column(moment) == to_calendar_date(moment).cast("timestamp_ntz")


def minute_number(moment: ColumnOrName) -> Column:
    """Convert a timestamp to whole minutes since 1970-01-01 00:00."""
    hours = unix_date(to_calendar_date(moment)).cast("bigint") * 24 + hour(moment)
    return hours * 60 + minute(moment)


def month_id(moment: ColumnOrName) -> Column:
    """Return the month as a ``yyyyMM`` integer."""
    return F.year(moment) * 100 + F.month(moment)


def day_id(moment: ColumnOrName) -> Column:
    """Return the date as a ``yyyyMMdd`` integer."""
    return month_id(moment).cast("bigint") * 100 + dayofmonth(moment)


def iso_date_text(moment: ColumnOrName) -> Column:
    """Format the date like ``2010-01-02``."""
    return to_calendar_date(moment).cast("string")


def full_date_name(moment: ColumnOrName) -> Column:
    """The day as in ``Saturday, 01-02-2010``."""
    return date_format(to_calendar_date(moment), "EEEE, MM-dd-yyyy")


def long_date(moment: ColumnOrName) -> Column:
    """Format the date like ``Saturday, January 2, 2010``."""
    return date_format(to_calendar_date(moment), "EEEE, MMMM d, yyyy")


def month_name(moment: ColumnOrName) -> Column:
    """The month as in ``January - 2010``."""
    return date_format(to_calendar_date(moment), "MMMM - yyyy")


def clock_minutes(moment: ColumnOrName) -> Column:
    """Format the time as 24-hour ``HH:mm``, truncating the seconds."""
    return substring_index(as_column(moment).cast("string"), " ", -1).substr(1, 5)
