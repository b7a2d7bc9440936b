"""Date helpers for the ledger's accounting periods."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def in_open_month(day: Column, last_month_end: date) -> Column:
    """Return whether the date is in a period still open for posting, or false if it is null."""
    return coalesce(day > lit(last_month_end), lit(False))


def post_date(day: Column, last_month_end: date) -> Column:
    """Return `day` if its month is open, otherwise the first day of the open month."""
    first_open_day = lit(last_month_end + timedelta(days=1))
    return when(in_open_month(day, last_month_end), day).otherwise(first_open_day)


def month_ends(last_month_end: date, count: int) -> list[date]:
    """Return `count` month-end dates up to and including `last_month_end`, oldest first."""
    dates = [last_month_end]
    while len(dates) < count:
        dates.insert(0, dates[0].replace(day=1) - timedelta(days=1))
    return dates
