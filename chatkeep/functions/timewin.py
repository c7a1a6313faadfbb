"""Time windows relative to an explicit as-of instant.

All stored times are epoch milliseconds in UTC. Every job takes one
``as_of`` so that a run is reproducible; window starts are computed once on
the driver and reach the Parquet scan as literals, where Catalyst can push
them down as range filters.
"""

from __future__ import annotations

import calendar
from datetime import datetime, timezone

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def to_ms(value: int | str | datetime) -> int:
    """Epoch milliseconds of an int (taken as ms), a datetime or an ISO text.

    Naive datetimes and texts without an offset are read as UTC.
    """
    if isinstance(value, bool):
        raise TypeError("a boolean is not a time")
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000


def from_ms(ms: int) -> datetime:
    """UTC datetime of epoch milliseconds."""
    return datetime.fromtimestamp(ms / 1000, tz=timezone.utc)


def minus_months(ms: int, months: int) -> int:
    """``ms`` moved back by calendar months, clamping the day of month.

    31 March minus one month is the last day of February, at the same time
    of day.
    """
    t = from_ms(ms - ms % 1000)
    index = t.year * 12 + (t.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    day = min(t.day, calendar.monthrange(year, month)[1])
    return to_ms(t.replace(year=year, month=month, day=day)) + ms % 1000


def ago(as_of: int, *, days: int = 0, weeks: int = 0, hours: int = 0, months: int = 0) -> int:
    """Epoch ms of ``as_of`` minus the given span. Callers compare strictly."""
    out = as_of - (days + 7 * weeks) * DAY_MS - hours * HOUR_MS
    return minus_months(out, months) if months else out


def floor_second(ms: int) -> int:
    """``ms`` truncated down to a whole second."""
    return ms - ms % 1000
