"""UTC calendar helpers that do not depend on the session time zone.

Timestamps are instants; a station's "day" is always the UTC calendar day.
Going through epoch microseconds keeps results identical whatever
``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from ``start`` to ``end`` as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def to_utc_timestamp_literal(value) -> Column:
    """A timestamp literal from a ``datetime`` or ISO text.

    An aware value is taken as it is.  A naive value is read as local time of
    this process, which is how PySpark hands back collected timestamps; ISO
    text without an offset is read as UTC.
    """
    import datetime as _dt

    utc = _dt.timezone.utc
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        if value.tzinfo is None:
            value = value.replace(tzinfo=utc)
    if isinstance(value, _dt.datetime):
        aware = value if value.tzinfo is not None else value.astimezone(utc)
        us = (aware - _dt.datetime(1970, 1, 1, tzinfo=utc)) // _dt.timedelta(microseconds=1)
        return F.timestamp_micros(F.lit(us))
    raise TypeError(f"unsupported timestamp value: {value!r}")


def date_literal(value) -> Column:
    """A date literal from a ``date`` or ISO text."""
    import datetime as _dt

    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(value)
