"""Time-zone-independent helpers for SAS dates, compact date strings and calendar attributes."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    floor,
    last_day,
    lit,
    make_date,
    quarter,
    substring,
    weekday,
    weekofyear,
    when,
)

# SAS counts days from this date.
SAS_EPOCH = date(1960, 1, 1)


def date_to_sas_day(day: date) -> int:
    """Convert a Python date to a SAS day number."""
    return (day - SAS_EPOCH).days


def sas_day_number(date_col: Column) -> Column:
    """Convert a date column to a SAS day number, which is negative before 1960."""
    return datediff(date_col, lit(SAS_EPOCH))


def sas_date(days: Column) -> Column:
    """Convert a SAS day number to a date, rounding down; null for NaN or outside years 1-9999."""
    in_range = (days >= date_to_sas_day(date.min)) & (
        days < date_to_sas_day(date.max) + 1
    )
    return when(in_range, date_add(lit(SAS_EPOCH), floor(days).cast("int")))


def sas_day(days: Column) -> Column:
    """Extract the day of the month from a SAS day number."""
    return dayofmonth(sas_date(days))


def sas_timestamp(days: Column) -> Column:
    """Convert a SAS day number to a `timestamp_ntz` at midnight."""
    return sas_date(days).cast("timestamp_ntz")


def date_or_null(year: Column, month: Column, day: Column) -> Column:
    """Build a date from year, month and day; null if it is invalid or outside years 1-9999."""
    start = when(
        year.between(1, 9999) & month.between(1, 12), make_date(year, month, lit(1))
    )
    return when(day.between(1, dayofmonth(last_day(start))), date_add(start, day - 1))


def parse_compact_date(text: Column, fmt: str) -> Column:
    """Parse a string of exactly eight digits in a format such as 'MMDDYYYY'; null if invalid."""
    parts = [
        substring(text, fmt.index(part) + 1, len(part)) for part in ("YYYY", "MM", "DD")
    ]
    not_year_zero = f"(?!.{{{fmt.index('YYYY')}}}0000)"
    well_formed = text.rlike(rf"\A{not_year_zero}[0-9]{{8}}\z")
    return when(well_formed, concat_ws("-", *parts).try_cast("date"))


def year_month(date_col: Column) -> Column:
    """Return the year and month as a YYYYMM integer, e.g. 201605."""
    return F.year(date_col) * 100 + F.month(date_col)


def day_of_week(date_col: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_col) - 1


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date_col, weekday(date_col))


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Build the time dimension columns. `week` is the ISO week, but `year` is the calendar year."""
    return {
        "sas_timestamp": sas_day_number(date_col),
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": dayofmonth(date_col),
        "week": weekofyear(date_col),
        "day_of_week": day_of_week(date_col),
        "quarter": quarter(date_col),
    }
