"""Date range filters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def booked_between(start: date | None, end: date | None) -> Column:
    """Check whether a feed row was booked in [`start`, `end`); None means unbounded.

    A null timestamp counts as the latest, so adjacent ranges cover the feed without overlap.
    """
    booking_date = col("tran_data_timestamp").cast("date")
    on_or_after_start = (
        lit(True)
        if start is None
        else booking_date.isNull() | (booking_date >= lit(start))
    )
    return (
        on_or_after_start
        if end is None
        else on_or_after_start & (booking_date < lit(end))
    )
