"""Date parsing and arithmetic for district data. Uses TIMESTAMP_NTZ, so the session time zone has no effect."""

import calendar
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true

# Supported formats: yyyy-MM-dd and M/d/yyyy for the years 1900 to 2099, each with an optional HH:mm:ss.
_YEAR_PATTERN = r"(?:19|20)[0-9]{2}"
_TIME_PATTERN = r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_YEAR_FIRST_PATTERN = rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}{_TIME_PATTERN}\z"
_MONTH_FIRST_PATTERN = (
    rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN})({_TIME_PATTERN})\z"
)

MIN_PARSEABLE_DATE = date(1900, 1, 1)
# Sentinel end date for open episodes, later than any parseable date.
OPEN_END_DATE = date(2100, 1, 1)

SCHOOL_YEAR_FIRST_MONTH = 8


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is converted to midnight on that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse a string in a supported format as a timestamp. Formats are never inferred: anything else returns null."""
    reordered = F.regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2$4")
    return (
        F.when(text.rlike(_YEAR_FIRST_PATTERN), text)
        .when(text.rlike(_MONTH_FIRST_PATTERN), reordered)
        .try_cast("timestamp_ntz")
    )


def parse_date(text: Column) -> Column:
    """Parse a string in a supported format as a date."""
    return parse_timestamp(text).cast("date")


def format_date(value: Column, separator: str = "-") -> Column:
    """Format a date or timestamp as year, month and day, joined by `separator`."""
    return F.replace(value.cast("date").cast("string"), F.lit("-"), F.lit(separator))


def is_after(left: Column, right: Column) -> Column:
    """Check whether `left` is strictly after `right`. Returns false if either is null."""
    return is_true(left > right)


def is_on_date(value: Column, day: date) -> Column:
    """Check whether a timestamp falls on `day`, using a range predicate on the raw column to allow data skipping."""
    midnight = datetime.combine(day, time.min)
    return (value >= timestamp_ntz_literal(midnight)) & (
        value < timestamp_ntz_literal(midnight + timedelta(days=1))
    )


def days_before(as_of: datetime, days: int) -> Column:
    """Return a rolling cutoff `days` days before `as_of`, at the same time of day."""
    return timestamp_ntz_literal(as_of - timedelta(days=days))


def elapsed_days(start: Column, as_of: datetime) -> Column:
    """Count the 24-hour periods from `start` to `as_of`, rounded down. Negative if `start` is after `as_of`."""
    # Shift both timestamps so that `as_of` is the last instant of its day; datediff then counts full 24-hour periods.
    to_end_of_day = datetime.combine(as_of, time.max) - as_of
    shift = F.expr(f"INTERVAL '{to_end_of_day.total_seconds():.6f}' SECOND")
    return F.datediff(F.lit(as_of.date()), (start + shift).cast("date"))


def is_within_years(start: Column, as_of: datetime, years: int) -> Column:
    """Check whether fewer than `years` full years have elapsed from `start` to `as_of`."""
    cutoff_year = as_of.year - years
    if (as_of.month, as_of.day) == (2, 29) and not calendar.isleap(cutoff_year):
        return start >= timestamp_ntz_literal(date(cutoff_year, 3, 1))
    return start > timestamp_ntz_literal(as_of.replace(year=cutoff_year))


def completed_years(start: Column, day: Column) -> Column:
    """Count the full years from `start` to `day`. In non-leap years, a 29 February anniversary falls on 1 March."""
    before_anniversary = F.month(day) * 100 + F.day(day) < F.month(start) * 100 + F.day(
        start
    )
    return F.year(day) - F.year(start) - before_anniversary.cast("int")


def school_year(day: Column) -> Column:
    """Return the school year of a date, identified by the calendar year in which it starts."""
    return F.year(day) - (F.month(day) < SCHOOL_YEAR_FIRST_MONTH).cast("int")


def school_year_start(as_of: datetime) -> date:
    """Return the first day of the school year containing `as_of`."""
    return date(
        as_of.year - (as_of.month < SCHOOL_YEAR_FIRST_MONTH), SCHOOL_YEAR_FIRST_MONTH, 1
    )


def to_month_index(day: Column) -> Column:
    """Convert a date to months since the start of year 0, so that consecutive months are consecutive integers."""
    return F.year(day) * 12 + F.month(day) - 1


def month_index_to_date(month_index: Column) -> Column:
    """Convert an index from `to_month_index` to the first day of that month."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    )


def floor_to_interval(value: Column, minutes: int) -> Column:
    """Round a timestamp down to the start of its `minutes`-minute bucket. Buckets restart at midnight each day."""
    minute_of_day = F.hour(value) * 60 + F.minute(value)
    midnight = value.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(mins=minute_of_day - minute_of_day % minutes)
