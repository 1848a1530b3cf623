"""Day-first date parsing and formatting, interval conversion, and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    floor,
    last_day,
    lit,
    make_date,
    month,
    pmod,
    when,
    year,
)

_DAY_FIRST_FORMAT = "dd.MM.yyyy"
# Reject year 0000, which is not a valid calendar year.
_DAY_FIRST_REGEX = r"\A[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4}\z"


def parse_day_first(text: Column) -> Column:
    """Parse a date in strict `dd.MM.yyyy` format, returning null for invalid input.

    Converting to an ISO string first makes the result independent of the session's time parser
    policy, under which some invalid dates raise even in `try_to_date`.
    """
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(text.rlike(_DAY_FIRST_REGEX), iso_date.try_cast("date"))


def format_day_first(date_col: Column) -> Column:
    """Format a date as `dd.MM.yyyy`."""
    return date_format(date_col, _DAY_FIRST_FORMAT)


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval between two timestamps to seconds, truncated toward zero."""
    return interval.cast("bigint")


def month_number(date_col: Column) -> Column:
    """Return a sequential month index, so months can be compared and subtracted as integers."""
    return year(date_col) * 12 + month(date_col) - 1


def month_end(month_index: Column) -> Column:
    """Return the last day of the month for an index produced by `month_number`."""
    return last_day(
        make_date(floor(month_index / 12), pmod(month_index, lit(12)) + 1, lit(1))
    )
