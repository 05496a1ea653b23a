"""Time arithmetic in UTC with 24-hour days, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
EPOCH_SQL = "timestamp_micros(0L)"

# How long an accepted review counts towards the expiring statistics.
RETENTION = timedelta(days=90)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime (UTC if naive) to epoch microseconds."""
    if isinstance(value, datetime):
        value = value.replace(tzinfo=value.tzinfo or timezone.utc) - EPOCH
    return value // timedelta(microseconds=1)


def timestamp_literal(value: datetime) -> str:
    """Build a timestamp literal that supports predicate pushdown."""
    return f"timestamp_micros({to_micros(value)}L)"


def add_duration(timestamp: str, duration: timedelta) -> str:
    """Add an exact duration to a timestamp."""
    return f"timestamp_micros(unix_micros({timestamp}) + {to_micros(duration)}L)"


def millis_between(start: str, end: str) -> str:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return f"unix_millis(timestamp_micros(unix_micros({end}) - unix_micros({start})))"


def truncate_to_millis(timestamp: str) -> str:
    """Round a timestamp down to millisecond precision."""
    return f"timestamp_millis(unix_millis({timestamp}))"


def epoch_day(timestamp: str) -> str:
    """Convert a timestamp to whole UTC days since the epoch."""
    return f"CAST(floor(unix_seconds({timestamp}) / 86400) AS INT)"


def epoch_day_to_timestamp(day: str) -> str:
    """Convert an epoch day to its timestamp at midnight UTC."""
    return f"timestamp_seconds(({day}) * 86400L)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date({epoch_day(timestamp)})"


def utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_date(timestamp)}, 'month')"


def in_time_range(timestamp: str, start: datetime, end: datetime) -> str:
    """Build a predicate that checks whether a timestamp is in ``[start, end)``."""
    return f"({timestamp} >= {timestamp_literal(start)} AND {timestamp} < {timestamp_literal(end)})"


@dataclass(frozen=True)
class HoppingWindows:
    """Epoch-aligned windows of ``size_days`` days that advance by ``step_days`` days."""

    size_days: int = 91
    step_days: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.step_days <= self.size_days:
            raise ValueError("The step must be positive and no longer than the window.")

    @property
    def size(self) -> timedelta:
        """The window duration."""
        return timedelta(days=self.size_days)

    def current(self, now: datetime) -> tuple[datetime, datetime]:
        """Return the start and end of the current window, the first to end after ``now``."""
        today = to_micros(now) // to_micros(timedelta(days=1))
        window_index = (today - self.size_days) // self.step_days + 1
        start = EPOCH + timedelta(days=window_index * self.step_days)
        return start, start + self.size

    def is_current(self, timestamp: str, now: datetime) -> str:
        """Build a predicate that checks whether a timestamp is in the current window."""
        return in_time_range(timestamp, *self.current(now))


# Today and the previous 90 days.
RECENT_WINDOWS = HoppingWindows(size_days=91, step_days=1)
