"""Date rules."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day(ts: Column) -> Column:
    """Calendar date of a timestamp without zone."""
    return ts.cast("date")


def add_days(ts: Column, days: Column) -> Column:
    """Date of ``ts`` plus ``days`` calendar days; NULL when either is null."""
    return F.date_add(day(ts), days)


def as_of_date(as_of: _dt.date | None) -> Column:
    """The aging date; the current date when none is given."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of)
