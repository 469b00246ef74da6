"""Expressions for game dates, kickoff times and the season calendar, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    lit,
    lpad,
    make_date,
    next_day,
    pmod,
    regexp_extract,
    rpad,
    substring_index,
    timestamp_micros,
    trim,
    unix_micros,
    when,
)

_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"
_MICROSECONDS_PER_HOUR = 3_600_000_000


def as_date(text: Column) -> Column:
    """Parse an ISO date such as ``2024-11-03``. Invalid dates and other text, such as ``TBD``, become null."""
    date_str = trim(text.cast("string"))
    return when(date_str.rlike(_ISO_DATE_PATTERN), date_str.try_cast("date"))


def as_time(text: Column) -> Column:
    """Normalize a time string to ``HH:mm:ss``, e.g. ``9:30`` to ``09:30:00``. Invalid values become null."""
    time_str = trim(text)
    hour = lpad(substring_index(time_str, ":", 1), 2, "0")
    minutes_and_seconds = rpad(regexp_extract(time_str, ":.*", 0), 6, ":00")
    return when(time_str.rlike(_TIME_PATTERN), concat(hour, minutes_and_seconds))


def kickoff_of(season: Column) -> Column:
    """Return the season's start date: the Thursday after the first Monday in September."""
    end_of_august = make_date(season, lit(8), lit(31))
    return date_add(next_day(end_of_august, "Mon"), 3)


def season_of(date: Column) -> Column:
    """Return the season that contains ``date``. A season runs until the next season's start date."""
    year = F.year(date)
    return year - (date < kickoff_of(year)).cast("int")


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(_MICROSECONDS_PER_HOUR))
    )
