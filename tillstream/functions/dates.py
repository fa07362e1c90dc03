"""Compact date parsing, and time bucketing that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_YEAR = 1950
MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def parse_compact_date(column: str, base_year: int = BASE_YEAR) -> Column:
    """Parse a yyMMdd string as a date in the 100 years starting at `base_year`, or null if invalid.

    Producers that treat the date as a number drop its leading zeros, so one to six digits are
    accepted: `229` is 2000-02-29.
    """
    date_int = f"try_cast(`{column}` AS int)"
    year = f"{base_year:d} + pmod(int({date_int} div 10000) - {base_year:d}, 100)"
    month = f"int({date_int} div 100) % 100"
    parsed_date = (
        f"date(try_make_timestamp_ntz({year}, {month}, {date_int} % 100, 0, 0, 0))"
    )
    return F.expr(
        rf"CASE WHEN `{column}` RLIKE r'\A[0-9]{{1,6}}\z' THEN {parsed_date} END"
    )


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return an index that increases by one for each calendar month."""
    return F.year(date) * 12 + F.month(date) - 1


def month_starts_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the first day of every month that overlaps the inclusive date range."""
    return F.sequence(
        month_start(start_date), month_start(end_date), F.expr("INTERVAL 1 MONTH")
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def window_index(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the index of the tumbling window containing the timestamp, counted from the Unix epoch."""
    return floor_div(F.unix_seconds(timestamp), window_seconds)


def window_start(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the start of the UTC-aligned tumbling window containing the timestamp."""
    return F.timestamp_seconds(window_index(timestamp, window_seconds) * window_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(window_index(timestamp, DAY).cast("int"))
