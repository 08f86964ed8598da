"""Time-zone-independent date and time expressions for readings.

A reading's timestamp is split across two columns: the date in `date_gmt` and the time of day in `time_gmt`, whose
date part is ignored. Jobs group and compare by integer epoch hours or seconds and convert to timestamps last.
This is cheaper than timestamp arithmetic and avoids functions that depend on the session time zone,
in which the hour skipped by daylight saving time does not exist.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofyear,
    expr,
    floor,
    hour,
    lit,
    make_date,
    right,
    substring,
    trunc,
    unix_date,
    when,
)

from plumehouse.functions.text import matches

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = HOURS_PER_DAY * SECONDS_PER_HOUR

DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECOND_OF_DAY = (
    f"(bigint(time_gmt - TIMESTAMP_NTZ '0001-01-01 00:00:00') % {SECONDS_PER_DAY})"
)
_SECOND = f"(bigint(unix_date(date_gmt)) * {SECONDS_PER_DAY} + {_SECOND_OF_DAY})"


def gmt_second_of_day() -> Column:
    """Return `time_gmt` as whole seconds since midnight."""
    return expr(_SECOND_OF_DAY)


def gmt_second() -> Column:
    """Return the reading's time in epoch seconds, or null if its date or time is null."""
    return expr(_SECOND)


def hour_number(date: Column | str, hour_of_day: Column) -> Column:
    """Convert a date and an hour of day to epoch hours."""
    return unix_date(date).cast("bigint") * HOURS_PER_DAY + hour_of_day


def gmt_hour() -> Column:
    """Return the reading's epoch hour, or null if its date or time is null."""
    return hour_number("date_gmt", hour("time_gmt"))


def gmt_month() -> Column:
    """Truncate the reading's date to the first day of the month."""
    return trunc("date_gmt", "month")


def seconds_to_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp."""
    return expr(_EPOCH) + expr("INTERVAL '1' SECOND") * epoch_seconds


def hours_to_timestamp(epoch_hours: Column) -> Column:
    """Convert epoch hours to the timestamp at the start of the hour."""
    return seconds_to_timestamp(epoch_hours * SECONDS_PER_HOUR)


def hours_to_date(epoch_hours: Column) -> Column:
    """Convert epoch hours to a date."""
    return date_from_unix_date(floor(epoch_hours / HOURS_PER_DAY).cast("int"))


def gmt_timestamp() -> Column:
    """Return the reading's timestamp at second precision, or null if its date or time is null."""
    return seconds_to_timestamp(gmt_second())


def format_clock_time(timestamp: Column) -> Column:
    """Format a whole-second timestamp as HH:mm:ss."""
    return right(timestamp.cast("string"), lit(len("HH:mm:ss")))


def hours_in_year(year: Column) -> Column:
    """Return the number of hours in the year: 8760, or 8784 in a leap year."""
    return dayofyear(make_date(year, lit(12), lit(31))) * HOURS_PER_DAY


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format. Return null for malformed or invalid dates."""
    return when(matches(text, DATE_PATTERN), text.try_cast("date"))


def parse_clock_minutes(text: Column) -> Column:
    """Parse a strict HH:mm time (00:00 to 23:59) into minutes since midnight. Return null for any other input."""
    minutes = substring(text, 1, 2).try_cast("int") * 60 + substring(
        text, 4, 2
    ).try_cast("int")
    return when(matches(text, CLOCK_PATTERN), minutes)


def local_hour() -> Column:
    """Return the hour of `time_local` (0 to 23), or null if it cannot be parsed."""
    text = col("time_local")
    return when(matches(text, CLOCK_PATTERN), substring(text, 1, 2).try_cast("int"))


def local_second() -> Column:
    """Return the reading's local time in epoch seconds, or null if its date or time cannot be parsed."""
    epoch_days = unix_date(parse_date(col("date_local"))).cast("bigint")
    return epoch_days * SECONDS_PER_DAY + parse_clock_minutes(col("time_local")) * 60
