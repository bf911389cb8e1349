"""Report periods as half-open date ranges.

Periods are written as plain comparisons on the ``day`` column so that they
reach the Parquet scan as pushed filters and prune month partitions; wrapping
the column in ``month()`` or ``year()`` would defeat both.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default clock of the reports: the last school day in the data and the end of it.
DEFAULT_AS_OF = dt.date(2025, 3, 31)
DEFAULT_NOW = dt.datetime(2025, 3, 31, 23, 59, 59)
DEFAULT_MONTH, DEFAULT_YEAR = 3, 2025


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def month_bounds(month: int, year: int) -> tuple[dt.date, dt.date]:
    """First day of the month and first day of the next one."""
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def in_month(day: Column | str, month: int, year: int) -> Column:
    start, end = month_bounds(month, year)
    d = F.col(day) if isinstance(day, str) else day
    return (d >= F.lit(start)) & (d < F.lit(end))


def since(day: Column | str, as_of, days: int) -> Column:
    """``day >= as_of - days``, with no upper bound (late-dated rows count)."""
    d = F.col(day) if isinstance(day, str) else day
    return d >= F.lit(as_date(as_of) - dt.timedelta(days=days))


def between_days(day: Column | str, as_of, start_back: int, end_back: int) -> Column:
    """``as_of - start_back <= day <= as_of - end_back``."""
    d = F.col(day) if isinstance(day, str) else day
    a = as_date(as_of)
    return (d >= F.lit(a - dt.timedelta(days=start_back))) & (d <= F.lit(a - dt.timedelta(days=end_back)))


def same_month_any_year(day: Column | str, month: int) -> Column:
    """Month number equals ``month`` in any year."""
    d = F.col(day) if isinstance(day, str) else day
    return F.month(d) == F.lit(month)


def school_year_bounds(school_year: str) -> tuple[dt.date, dt.date]:
    """'Y1/Y2' covers 1 July Y1 to 30 June Y2 inclusive."""
    first, second = (int(part) for part in school_year.split("/"))
    return dt.date(first, 7, 1), dt.date(second, 6, 30)


def months_back(as_of, months: int) -> dt.date:
    """``as_of`` minus whole calendar months, clamped to the month's last day."""
    a = as_date(as_of)
    total = a.year * 12 + (a.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(a.day, last))


def month_key(day: Column | str) -> Column:
    d = F.col(day) if isinstance(day, str) else day
    return F.date_format(d, "yyyy-MM")


class Period:
    """A set of days: a half-open date range, optionally also limited to one month number.

    It yields a predicate on the ``day`` column and, for fact tables stored
    partitioned by 'yyyy-MM' month, a predicate on that partition column, so
    the scan skips whole partitions as well as row groups.
    """

    def __init__(self, start: dt.date | None = None, end: dt.date | None = None,
                 month_number: int | None = None):
        self.start, self.end, self.month_number = start, end, month_number

    def __repr__(self) -> str:
        return f"Period({self.start}, {self.end}, {self.month_number})"

    def day_predicate(self, day: str = "day") -> Column:
        d = F.col(day)
        cond = F.lit(True)
        if self.start is not None:
            cond = cond & (d >= F.lit(self.start))
        if self.end is not None:
            cond = cond & (d < F.lit(self.end))
        if self.month_number is not None:
            cond = cond & (F.month(d) == F.lit(self.month_number))
        return cond

    def month_predicate(self, month: str = "month") -> Column:
        m = F.col(month)
        cond = F.lit(True)
        if self.start is not None:
            cond = cond & (m >= F.lit(self.start.strftime("%Y-%m")))
        if self.end is not None:
            last = self.end - dt.timedelta(days=1)
            cond = cond & (m <= F.lit(last.strftime("%Y-%m")))
        if self.month_number is not None:
            cond = cond & (F.substring(m, 6, 2) == F.lit(f"{self.month_number:02d}"))
        return cond


def month_period(month: int, year: int) -> Period:
    start, end = month_bounds(month, year)
    return Period(start, end)


def since_period(as_of, days: int) -> Period:
    """``day >= as_of - days`` with no upper bound."""
    return Period(as_date(as_of) - dt.timedelta(days=days), None)


def day_period(day) -> Period:
    d = as_date(day)
    return Period(d, d + dt.timedelta(days=1))


def range_period(first, last) -> Period:
    """Days from ``first`` to ``last`` inclusive."""
    return Period(as_date(first), as_date(last) + dt.timedelta(days=1))


def month_any_year_period(month: int) -> Period:
    return Period(None, None, int(month))
