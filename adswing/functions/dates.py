"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from adswing.functions.expressions import literal

SECONDS_PER_DAY = 86_400


def between(date_expr: str, start_date: date, end_date: date) -> str:
    """Check whether a date is in an inclusive range. Supports predicate pushdown."""
    return (
        f"({date_expr} >= {literal(start_date)} AND {date_expr} <= {literal(end_date)})"
    )


def between_utc(timestamp: str, start_date: date, end_date: date) -> str:
    """Check whether a timestamp's UTC date is in an inclusive range. Supports predicate pushdown."""
    end_exclusive = end_date + timedelta(1)
    return f"({timestamp} >= TIMESTAMP '{start_date} 00:00:00Z' AND {timestamp} < TIMESTAMP '{end_exclusive} 00:00:00Z')"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def format_utc_timestamp(timestamp: str) -> str:
    """Format a timestamp as ``2026-07-01 09:30:00 UTC``."""
    return f"(string(TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_seconds({timestamp}) * INTERVAL 1 SECOND) || ' UTC')"


def days_around(date_expr: str, max_days: int) -> str:
    """Return an array of the dates within ``max_days`` days of a date, inclusive."""
    return f"sequence(date_sub({date_expr}, {max_days}), date_add({date_expr}, {max_days}))"


def week_start(date_expr: str) -> str:
    """Return the Sunday on or before a date."""
    return f"date_sub({date_expr}, dayofweek({date_expr}) - 1)"
