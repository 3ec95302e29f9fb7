"""Date parsing for the exports and business-day arithmetic. Nothing here depends on a time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.parsing import matches_pattern

_YEAR = "(?!0000)[0-9]{4}"
_MONTH_ONLY = _YEAR + "-[0-9]{2}"
_ISO = _MONTH_ONLY + "(?:-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?)?"
_MONTH_DAY_YEAR = "([0-9]{1,2})/([0-9]{1,2})/(" + _YEAR + ")"

# 1970-01-01 was a Thursday, three days after a Monday.
_EPOCH_WEEKDAY = 3


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss]``, ``yyyy-MM`` or ``M/d/yyyy`` as a ``timestamp_ntz``.

    A missing day defaults to the first of the month. Other formats and invalid dates return null.
    """
    reordered = F.regexp_replace(text, _MONTH_DAY_YEAR, "$3-$1-$2")
    iso = F.when(matches_pattern(text, _ISO), text).when(
        matches_pattern(text, _MONTH_DAY_YEAR), reordered
    )
    return iso.try_cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Like ``parse_date``, but accepts any ISO time, such as one with fractional seconds."""
    return F.when(
        matches_pattern(text, f"{_MONTH_ONLY}-.*"), text.try_cast("timestamp_ntz")
    ).otherwise(parse_date(text))


def is_month_only(text: Column) -> Column:
    """Return whether a date has the format ``yyyy-MM``, meaning its day is imputed. Never null."""
    return F.coalesce(matches_pattern(text, _MONTH_ONLY), F.lit(False))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(date_col), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def business_days_between(start: Column, end: Column) -> Column:
    """Count the weekdays (Monday to Friday) from ``start``, inclusive, to ``end``, exclusive.

    Holidays and the time of day are ignored, and null input returns null. If ``end`` comes first
    the count is negative and ``start`` is still inclusive: Monday back to Sunday is -1,
    Saturday back to Friday is 0.
    """
    start_day = F.unix_date(start.cast("date"))
    end_day = F.unix_date(end.cast("date"))
    offset = (end_day < start_day).cast("int") + _EPOCH_WEEKDAY
    return _count_weekdays(end_day + offset) - _count_weekdays(start_day + offset)


def _count_weekdays(days_from_monday: Column) -> Column:
    return F.floor(days_from_monday / 7) * 5 + F.least(
        F.pmod(days_from_monday, 7), F.lit(5)
    )
