"""UTC calendar maths on timestamp columns, independent of the session time zone.

Every function returns a Column so that Catalyst keeps it inside whole-stage
code generation.  The month filter is a half-open range against literal
instants, which the Parquet reader receives as pushed min/max predicates
(``year()``/``month()`` predicates would only push ``IsNotNull``).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_bounds(year: int, month: int) -> tuple[datetime, datetime]:
    """First instant of the month and of the next month, in UTC."""
    start = datetime(year, month, 1, tzinfo=timezone.utc)
    nxt = datetime(year + (month == 12), month % 12 + 1, 1, tzinfo=timezone.utc)
    return start, nxt


def in_month(ts: Column | str, year: int, month: int) -> Column:
    """True when ``ts`` lies in the UTC calendar month; null timestamps drop out."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    start, nxt = month_bounds(year, month)
    return (ts >= F.lit(start)) & (ts < F.lit(nxt))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as ``timestamp_ntz``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall_clock(ts))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_wall_clock(ts)).cast("int")


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_wall_clock(ts)).cast("int")


def utc_year_month(ts: Column | str) -> Column:
    """``yyyy-MM`` text of an instant in UTC."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM")


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole-second difference: each end is floored to epoch seconds first.

    From 00:00:00.9 to 00:00:01.1 this gives 1, not 0; the result may be
    negative and is null when either end is null.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (F.unix_seconds(end) - F.unix_seconds(start)).cast("bigint")


def wall_clock_as_utc(ts_ntz: Column | str) -> Column:
    """Read a ``timestamp_ntz`` wall-clock value as a UTC instant."""
    ts_ntz = F.col(ts_ntz) if isinstance(ts_ntz, str) else ts_ntz
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ts_ntz).cast("timestamp")
