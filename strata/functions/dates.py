"""Column expressions for dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _calendar_date(x: Column) -> Column:
    """The date written by an eight-digit positive ``yyyymmdd`` integer, else NULL.

    Built from integer arithmetic (year, month, day checked against the
    month's last day) rather than a text parse, which is several times
    cheaper per row and exact for every 8-digit value.
    """
    year = (x / 10000).cast("int")
    month = (x / 100).cast("int") % 100
    day = x % 100
    shape_ok = (x >= 10_000_000) & (x <= 99_999_999) & month.between(1, 12) & (day >= 1)
    month_end = F.dayofmonth(F.last_day(F.when(shape_ok, F.make_date(year, month, F.lit(1)))))
    return F.when(shape_ok & (day <= month_end), F.make_date(year, month, day))


def int_to_date(c: str | Column, strict: bool = False) -> Column:
    """A ``yyyymmdd`` integer as a date.

    NULL when the value is NULL, 0, or its decimal text (minus sign counted)
    is not eight characters long.  Eight-digit values that are no calendar
    date (``20230230``) become NULL, or raise when ``strict``.
    """
    x = _col(c)
    if strict:
        text = x.cast("string")
        return F.when((x != 0) & (F.length(text) == 8), F.to_date(text, "yyyyMMdd"))
    return _calendar_date(x)


def is_invalid_int_date(c: str | Column, calendar: bool = False) -> Column:
    """True for a non-NULL integer date that is <= 0 or not eight characters long.

    With ``calendar`` an eight-digit value that is no real date is invalid too.
    NULL is never invalid.
    """
    x = _col(c)
    bad = (x <= 0) | (F.length(x.cast("string")) != 8)
    if calendar:
        bad = bad | _calendar_date(x).isNull()
    return x.isNotNull() & bad


def null_after(c: str | Column, as_of: dt.date) -> Column:
    """The date, or NULL when it lies after ``as_of`` (old dates are kept)."""
    x = _col(c)
    return F.when(x <= F.lit(as_of), x)


def month_start(c: str | Column) -> Column:
    """First day of the date's month (NULL stays NULL)."""
    return F.trunc(_col(c), "month")
