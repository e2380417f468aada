"""Reference timestamps and date helpers. All timestamps are naive UTC.

Entry points take ``as_of`` instead of reading the wall clock, so reruns are deterministic. The
defaults are fixed for the same reason; the CLI passes the current time.
"""

from datetime import date, datetime, timedelta

AS_OF = datetime(2025, 4, 24, 12)
PREVIOUS_REFRESH = datetime(2025, 4, 21)

# Maximum ingestion lag before a change is considered late.
REFRESH_INTERVAL = timedelta(minutes=15)


def days_before(as_of: datetime, days: int) -> date:
    """Return the date ``days`` days before ``as_of``."""
    return as_of.date() - timedelta(days=days)


def month_start(as_of: datetime) -> date:
    """Return the first day of the month containing ``as_of``."""
    return date(as_of.year, as_of.month, 1)


def year_start(as_of: datetime) -> date:
    """Return the first day of the year containing ``as_of``."""
    return date(as_of.year, 1, 1)
