"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_EPOCH = dt.date(1970, 1, 1)


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def local_day(ts: Column, tz: str) -> Column:
    """Calendar day of an instant in the IANA zone ``tz``."""
    if tz in ("UTC", "Etc/UTC", "Z"):
        return utc_day(ts)
    shifted = F.unix_micros(F.from_utc_timestamp(ts, tz))
    return F.date_from_unix_date(F.floor(shifted / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def days_between(end: Column, start: Column) -> Column:
    """Whole days from ``start`` to ``end`` as an int."""
    return F.datediff(end, start).cast("int")


def on_days(day: Column, days: Collection[dt.date | None]) -> Column:
    """Whether a date column holds one of ``days``; None stands for a missing date.

    On a partition column this prunes folders. Days go in as numbers, since
    Spark takes no Python date before the year 1000 as a literal and shifts
    those before 1582.
    """
    known = [F.date_from_unix_date(F.lit((d - _EPOCH).days)) for d in days if d is not None]
    found = day.isin(*known) if known else F.lit(False)
    return found | day.isNull() if None in days else found


def days_around(days: Collection[dt.date], before: int = 0, after: int = 0) -> list[dt.date]:
    """Every day from ``before`` days before to ``after`` days after one of ``days``, inside the calendar."""
    numbers = {d.toordinal() + k for d in days for k in range(-before, after + 1)}
    return [dt.date.fromordinal(n) for n in sorted(numbers) if 1 <= n <= dt.date.max.toordinal()]
