"""Date, month and duration expressions for wall-clock timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` first convert a ``timestamp_ntz`` to the session
time zone, which shifts trips during daylight saving transitions. These expressions avoid that
conversion, so results do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive datetime."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"trip times carry no time zone, but {timestamp} does")
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_date(column: str) -> Column:
    """Cast a timestamp to a date. A ``yyyy-MM`` string becomes the first day of that month."""
    return F.col(column).cast("date")


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.expr(
        f"cast(cast({column} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({column}))"
    )


def month_start(column: str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(to_date(column), "month")


def month_label(column: str) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return F.date_format(to_date(column), "yyyy-MM")


def month_index(column: str) -> Column:
    """Return the number of months since year 0, for computing differences in calendar months."""
    date_col = to_date(column)
    return F.year(date_col) * 12 + F.month(date_col)


def lagged_month(logical_date: str, lag: Column | int) -> Column:
    """Return a run's ``yyyy-MM`` data month, which is ``lag`` months before its logical date."""
    return F.date_format(F.add_months(logical_date, -lag), "yyyy-MM")


def year_label(month: str) -> Column:
    """Extract the four-digit year from a ``yyyy-MM`` month."""
    return F.substring(month, 1, 4)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating fractional seconds."""
    start, end = (
        F.col(timestamp) if isinstance(timestamp, str) else timestamp
        for timestamp in (start, end)
    )
    return (end - start).cast("long")


def wait_seconds() -> Column:
    """Return the whole seconds from request to pickup, or null if the request is after the pickup."""
    is_valid_wait = F.col("request_datetime") <= F.col("pickup_datetime")
    return F.when(is_valid_wait, seconds_between("request_datetime", "pickup_datetime"))


def is_in_dates(column: str, dates: Collection[date | None]) -> Column:
    """Check whether a date column is in ``dates``, where ``None`` matches null. Supports partition pruning."""
    date_literals = ", ".join(
        f"DATE '{day.isoformat()}'" for day in dates if day is not None
    )
    predicate = (
        F.expr(f"{column} IN ({date_literals})") if date_literals else F.lit(False)
    )
    return predicate | F.isnull(column) if None in dates else predicate
