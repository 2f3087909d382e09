"""Warehouse calendar range, date keys and date features."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    date_format,
    dayofmonth,
    make_date,
    month,
    quarter,
    trunc,
    weekday,
    weekofyear,
    when,
    year,
)

from fetemart.functions.text import as_column

CALENDAR_START = date(2022, 1, 1)
CALENDAR_END = date(2026, 12, 31)
CALENDAR_DAYS = (CALENDAR_END - CALENDAR_START).days + 1


def in_calendar(day: Column | str) -> Column:
    """Return whether the date is within the calendar range."""
    return as_column(day).between(CALENDAR_START, CALENDAR_END)


def calendar_day(timestamp: Column | str) -> Column:
    """Return the date of a timestamp, or null if it is outside the calendar range."""
    day = as_column(timestamp).cast("date")
    return when(in_calendar(day), day)


def date_key(day: Column | str) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def date_from_key(key: Column | str) -> Column:
    """Convert a yyyymmdd integer key to a date."""
    key = as_column(key)
    return make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def format_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def is_weekend(day: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday(day) >= 5).cast("int")


def day_features(day: Column | str) -> dict[str, Column]:
    """Return calendar features for a date, keyed by name. ``dow`` is 0 on Monday."""
    return {
        "dow": weekday(day),
        "is_weekend": is_weekend(day),
        "week_of_year": weekofyear(day),
        "month": month(day),
        "quarter": quarter(day),
    }


def month_features(month_num: Column) -> dict[str, Column]:
    """Return calendar features for a month number (1 to 12), keyed by name."""
    return {
        "month_num": month_num,
        "quarter": ceil(month_num / 3).cast("int"),
        "is_q4": (month_num >= 10).cast("int"),
    }
