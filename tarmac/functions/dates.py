"""Date expressions: weekday conventions, month arithmetic, calendar flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date_literal(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def iso_weekday(d: str | Column) -> Column:
    """Monday 1 ... Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def weekday_from_sunday(d: str | Column) -> Column:
    """Sunday 0 ... Saturday 6."""
    return (F.dayofweek(_col(d)) - 1).cast("int")


def weekday_from_monday(d: str | Column) -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(_col(d)).cast("int")


def months_before(as_of: str | dt.date, months: int) -> Column:
    """``as_of`` less ``months`` months, clamped to month end (2024-02-29 less 36 months is 2021-02-28)."""
    return F.add_months(as_of_date(as_of), -months)


def as_of_date(as_of: str | dt.date | None) -> Column:
    return F.current_date() if as_of is None else as_date_literal(as_of)


def is_month_end(d: str | Column) -> Column:
    return _col(d) == F.last_day(_col(d))


def season(month: str | Column) -> Column:
    """December-February 0, March-May 1, June-August 2, September-November 3."""
    return F.floor((_col(month) % 12) / 3).cast("int")
