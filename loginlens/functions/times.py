"""Event time and run-date helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_ts(epoch: str = "evnt_ts_epoch", msecs: str = "evnt_ts_msecs") -> Column:
    """Event time in epoch milliseconds from whole seconds plus milliseconds."""
    return F.col(epoch).cast("bigint") * 1000 + F.col(msecs).cast("bigint")


def as_date(value: str | dt.date) -> dt.date:
    """Accept ``'YYYY-MM-DD'`` or a ``date``."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def day_offset(value: str | dt.date, days: int) -> dt.date:
    """``value`` plus ``days`` whole days (negative to go back)."""
    return as_date(value) + dt.timedelta(days=days)


def day_range(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    """Every day from ``first`` to ``last`` inclusive."""
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]
