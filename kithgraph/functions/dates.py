"""Birth dates, ages and time buckets. All functions are independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches month/day/year, with optional zero padding for month and day. Year 0000 is rejected.
_BIRTH_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def parse_birth_date(text: Column) -> Column:
    """Parse month/day/year, returning null for other formats and invalid dates."""
    iso_date = F.regexp_replace(text, _BIRTH_DATE_PATTERN, "$3-$1-$2")
    return F.when(text.rlike(_BIRTH_DATE_PATTERN), iso_date.try_cast("date"))


def format_birth_date(birth_date: Column) -> Column:
    """Format a date as month/day/year, the inverse of `parse_birth_date`."""
    return F.date_format(birth_date, "M/d/yyyy")


def age_on(birth_date: Column, as_of: date) -> Column:
    """Return the age in completed years on ``as_of``, which is negative for a future birth date.

    February 29 birthdays fall on March 1 in non-leap years, which `months_between` gets wrong.
    """
    is_before_birthday = (
        F.month(birth_date) * 100 + F.dayofmonth(birth_date)
        > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(birth_date) - is_before_birthday.cast("int")


def next_birthday(birth_date: Column, as_of: date) -> Column:
    """Return the first birthday on or after ``as_of``. February 29 maps to March 1 in non-leap years."""

    def birthday_in_year(year: int) -> Column:
        first_of_month = F.make_date(F.lit(year), F.month(birth_date), F.lit(1))
        return F.date_add(first_of_month, F.dayofmonth(birth_date) - 1)

    birthday_this_year = birthday_in_year(as_of.year)
    return F.when(birthday_this_year >= F.lit(as_of), birthday_this_year).otherwise(
        birthday_in_year(as_of.year + 1)
    )


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the ``duration``-long time bucket containing ``timestamp``, counted from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div",
        micros - F.pmod(micros, F.lit(to_microseconds(duration))),
        F.lit(to_microseconds(duration)),
    )


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start timestamp of the time bucket given by `period_number`."""
    return F.timestamp_micros(
        period_number(timestamp, duration) * to_microseconds(duration)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC calendar month containing ``timestamp``."""
    return F.trunc(utc_day(timestamp), "month")
