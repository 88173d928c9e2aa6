"""Date-range predicates and local-time conversion.

Report filters take optional inclusive calendar days in a time zone and turn
them into a half-open instant range ``[start 00:00, day after end 00:00)``.
The bounds are computed once on the driver as literals, so the comparison
reaches the Parquet scan as a pushed filter and no microsecond is lost.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_date(value) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def as_instant(value) -> dt.datetime:
    """A timezone-aware instant from a datetime or ISO-8601 text; naive means UTC."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(str(value).strip().replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def day_start(day, tz: str) -> dt.datetime:
    """The instant of 00:00 local time on ``day`` in zone ``tz`` (UTC aware)."""
    local = dt.datetime.combine(_as_date(day), dt.time(0), tzinfo=ZoneInfo(tz))
    return local.astimezone(dt.timezone.utc)


def day_bounds(start, end, tz: str = "UTC") -> tuple[dt.datetime | None, dt.datetime | None]:
    """Half-open instant bounds for inclusive local days; None means unbounded."""
    s, e = _as_date(start), _as_date(end)
    lo = day_start(s, tz) if s is not None else None
    hi = day_start(e + dt.timedelta(days=1), tz) if e is not None else None
    return lo, hi


def in_day_range(col: Column, start, end, tz: str = "UTC") -> Column:
    """Predicate keeping instants within the optional inclusive local days."""
    lo, hi = day_bounds(start, end, tz)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (col >= F.lit(lo))
    if hi is not None:
        cond = cond & (col < F.lit(hi))
    return cond


def local_time(col: Column, tz: str) -> Column:
    """Wall-clock time of an instant in ``tz`` as ``timestamp_ntz``.

    Independent of the session time zone: the cast to ``timestamp_ntz`` gives
    the session's wall time, which is then moved into ``tz``.
    """
    return F.convert_timezone(F.current_timezone(), F.lit(tz), col.cast("timestamp_ntz"))


def local_month(col: Column, tz: str) -> Column:
    """First day of the calendar month of an instant in ``tz``."""
    return F.trunc(F.to_date(local_time(col, tz)), "month")


def format_local(col: Column, pattern: str, tz: str = "UTC") -> Column:
    """Format an instant in ``tz`` with a datetime pattern."""
    return F.date_format(local_time(col, tz), pattern)
