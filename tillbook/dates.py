"""Helpers for parsing run dates and building date ranges."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

DateLike = date | str


def as_date(value: DateLike) -> date:
    """Parse a date or ``YYYY-MM-DD`` string. Anything else is rejected because run dates appear in partition paths."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    try:
        parsed = date.fromisoformat(value)
    except (TypeError, ValueError):
        parsed = None
    if parsed is None or parsed.isoformat() != value:
        raise ValueError(f"expected a date as YYYY-MM-DD, got {value!r}")
    return parsed


def utc_today() -> date:
    """Return the current date in UTC, the time zone used for all order dates."""
    return datetime.now(timezone.utc).date()


def distinct_dates(values: Iterable[DateLike]) -> list[date]:
    """Deduplicate the dates and sort them in ascending order. At least one date is required."""
    days = sorted({as_date(value) for value in values})
    if not days:
        raise ValueError("at least one date is required")
    return days


def each_day(first: DateLike, last: DateLike) -> list[date]:
    """Return every date from ``first`` to ``last``, inclusive."""
    first, last = as_date(first), as_date(last)
    return [first + timedelta(offset) for offset in range((last - first).days + 1)]


def month_ends(first: DateLike, last: DateLike) -> list[date]:
    """Return the month-end dates from ``first`` to ``last``, inclusive."""
    return [day for day in each_day(first, last) if (day + timedelta(1)).day == 1]
