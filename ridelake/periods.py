"""Month arithmetic for job parameters. Months are strings in ``yyyy-MM`` format."""

from __future__ import annotations

import re
from datetime import date

MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"


def validate_month(month: str) -> str:
    """Return ``month`` if it is a valid ``yyyy-MM``. Months become folder names, so typos must fail."""
    if not re.fullmatch(MONTH_PATTERN, month):
        raise ValueError(f"not a yyyy-MM month: {month!r}")
    return month


def first_day(month: str) -> date:
    """Return the first day of a month."""
    return date.fromisoformat(f"{validate_month(month)}-01")


def shift_month(month: str, offset: int) -> str:
    """Return the month ``offset`` months later, or earlier if negative."""
    return _format_month_ordinal(_to_month_ordinal(first_day(month)) + offset)


def month_range(first: str, last: str) -> list[str]:
    """Return all months from ``first`` to ``last``, inclusive."""
    start = _to_month_ordinal(first_day(first))
    end = _to_month_ordinal(first_day(last))
    if end < start:
        raise ValueError(f"the month range {first} to {last} runs backwards")
    return [_format_month_ordinal(ordinal) for ordinal in range(start, end + 1)]


def data_month(logical_date: date, lag: int) -> str:
    """Return the data month that a run processes. Files are published ``lag`` months behind the schedule."""
    return _format_month_ordinal(_to_month_ordinal(logical_date) - lag)


def get_logical_date(month: str, lag: int) -> date:
    """Return the logical date of the run that processes a data month."""
    return first_day(shift_month(month, lag))


def _to_month_ordinal(day: date) -> int:
    return day.year * 12 + day.month - 1


def _format_month_ordinal(ordinal: int) -> str:
    year, month = divmod(ordinal, 12)
    return f"{year:04d}-{month + 1:02d}"
