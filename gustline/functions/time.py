"""Wall-clock time helpers that never consult the session time zone.

Readings are ``timestamp_ntz`` values.  ``date_trunc`` and literals built
from Python ``datetime`` objects pass through zoned timestamps, which shifts
values inside a daylight-saving gap or when the Python and session zones
differ.  These helpers use only zone-free operations: ``to_date``, ``hour``,
``minute`` and ``second`` of a ``timestamp_ntz``, interval arithmetic and
casts from text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date | None) -> Column:
    """A ``timestamp_ntz`` literal (a date means its midnight)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_start(c: Column | str) -> Column:
    return F.to_date(_col(c)).cast("timestamp_ntz")


def hour_start(c: Column | str) -> Column:
    """The timestamp truncated to its clock hour."""
    c = _col(c)
    return day_start(c) + F.make_dt_interval(hours=F.hour(c))


def whole_second(c: Column | str) -> Column:
    """The timestamp without its fraction of a second."""
    c = _col(c)
    return day_start(c) + F.make_dt_interval(hours=F.hour(c), mins=F.minute(c), secs=F.second(c))


def truncate(c: Column | str, unit: str) -> Column:
    units = {"day": day_start, "hour": hour_start, "second": whole_second}
    return units[unit](c)


def on_day(day: dt.date, ts: str = "timestamp") -> Column:
    """Rows dated ``day``, as a timestamp range that Parquet scans can use to skip data."""
    return (F.col(ts) >= ntz(day)) & (F.col(ts) < ntz(day + dt.timedelta(days=1)))
