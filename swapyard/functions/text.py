"""Display formatting used by the dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dhms(seconds: Column):
    s = seconds.cast("bigint")
    days = F.floor(s / 86400)
    hours = F.floor(F.pmod(s, F.lit(86400)) / 3600)
    minutes = F.floor(F.pmod(s, F.lit(3600)) / 60)
    secs = F.pmod(s, F.lit(60))
    return days, hours, minutes, secs


def format_uptime(seconds: Column, with_seconds: bool = False) -> Column:
    """``1d 1h 1m`` (or ``1d 1h 1m 1s``) for 90061 seconds; no padding."""
    d, h, m, s = _dhms(seconds)
    if with_seconds:
        out = F.format_string("%dd %dh %dm %ds", d, h, m, s)
    else:
        out = F.format_string("%dd %dh %dm", d, h, m)
    return F.when(seconds.isNotNull(), out)


def format_uptime_clock(seconds: Column) -> Column:
    """``25 hr 01 min`` for 90061 seconds: whole hours and zero-padded minutes."""
    s = seconds.cast("bigint")
    return F.when(
        s.isNotNull(), F.format_string("%d hr %02d min", F.floor(s / 3600), F.floor(F.pmod(s, F.lit(3600)) / 60))
    )


def short_id_after_dash(bms_id: Column) -> Column:
    """Text after the last ``-``; the whole id when it has none; ``""`` when
    the id is missing."""
    return F.coalesce(F.substring_index(bms_id, "-", -1), F.lit(""))


def short_id_prefix(bms_id: Column, length: int = 12, missing: str = "---") -> Column:
    """First ``length`` characters of the id, ``missing`` when it is absent."""
    return F.coalesce(F.substring(bms_id, 1, length), F.lit(missing))


def slot_label(slot: Column) -> Column:
    """``SLOT 07``: the slot number padded to two digits (never truncated)."""
    return F.format_string("SLOT %02d", slot)
