"""Topic rules.

Topics are case-sensitive and never trimmed.  Two dashboards classify them
slightly differently, and both rules are kept:

* first match wins: exactly ``SMN/EDU`` is the meter, exactly
  ``SMN/HEARTBEAT`` the heartbeat, any topic containing ``SLOT`` a slot;
* the strict slot pattern ``SMN/DCU/%/SLOT/%`` (SQL ``LIKE``; the wildcards can
  span ``/`` and be empty).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

METER_TOPIC = "SMN/EDU"
HEARTBEAT_TOPIC = "SMN/HEARTBEAT"
DEFAULT_SUBSCRIPTION = "SMN/#"
STRICT_SLOT_PATTERN = "SMN/DCU/%/SLOT/%"


def matches_subscription(topic: Column, topic_filter: str = DEFAULT_SUBSCRIPTION) -> Column:
    """MQTT topic-filter matching (``+`` one level, trailing ``#`` any depth,
    including the parent itself: ``SMN/#`` matches ``SMN``).

    Filters of the common form ``prefix/#`` become an equality and a
    ``startswith``, which the Parquet reader can use for row-group skipping.
    """
    levels = topic_filter.split("/")
    if levels[-1] == "#" and all(lv not in ("+", "#") for lv in levels[:-1]):
        parent = "/".join(levels[:-1])
        if not parent:
            return ~topic.startswith("$")
        return (topic == parent) | topic.startswith(parent + "/")
    if "+" not in levels and "#" not in levels:
        return topic == topic_filter
    parts = []
    for i, lv in enumerate(levels):
        if lv == "#":
            parts.append("(/.*)?" if i else ".*")
            break
        sep = "/" if i else ""
        parts.append(sep + ("[^/]*" if lv == "+" else re.escape(lv)))
    pattern = "^" + "".join(parts) + "$"
    if levels[0] in ("+", "#"):
        return ~topic.startswith("$") & topic.rlike("(?s)" + pattern)
    return topic.rlike("(?s)" + pattern)


def topic_kind(topic: Column) -> Column:
    """``meter``, ``heartbeat``, ``slot`` or ``other`` by first match."""
    return (
        F.when(topic == METER_TOPIC, F.lit("meter"))
        .when(topic == HEARTBEAT_TOPIC, F.lit("heartbeat"))
        .when(topic.contains("SLOT"), F.lit("slot"))
        .otherwise(F.lit("other"))
    )


def is_meter(topic: Column) -> Column:
    """Topic is exactly the meter topic."""
    return topic == METER_TOPIC


def is_heartbeat(topic: Column) -> Column:
    """Topic is exactly the heartbeat topic."""
    return topic == HEARTBEAT_TOPIC


def is_loose_slot(topic: Column) -> Column:
    """Slot by the first-match rule: contains ``SLOT`` and is not the meter or
    heartbeat topic."""
    return topic.contains("SLOT") & (topic != METER_TOPIC) & (topic != HEARTBEAT_TOPIC)


def is_strict_slot(topic: Column) -> Column:
    """Topic matches ``SMN/DCU/%/SLOT/%``."""
    return topic.like(STRICT_SLOT_PATTERN)


def _signed_int_part(parts: Column, i: int) -> Column:
    p = F.get(parts, i)
    return F.when(p.rlike(r"^[+-]?[0-9]+\z"), p.try_cast("int"))


def slot_address(topic: Column) -> tuple[Column, Column]:
    """Rack (``dcu_id``) and slot numbers: zero-based parts 2 and 4 of the topic
    split on ``/``, read as integers so ``01`` equals 1.  A missing part or one
    that is not an optional sign and digits gives NULL."""
    parts = F.split(topic, "/")
    return _signed_int_part(parts, 2), _signed_int_part(parts, 4)


def canonical_slot_address(topic: Column) -> tuple[Column, Column]:
    """Rack and slot of a topic written exactly as ``SMN/DCU/{rack}/SLOT/{slot}``
    with unpadded positive numbers; NULLs for any other topic.  Matching these
    numbers against a grid position is the same as comparing the topic text
    with the position's formatted topic."""
    parts = F.split(topic, "/")
    ok = (
        (F.size(parts) == 5)
        & (F.get(parts, 0) == "SMN")
        & (F.get(parts, 1) == "DCU")
        & (F.get(parts, 3) == "SLOT")
        & F.get(parts, 2).rlike(r"^[1-9][0-9]*\z")
        & F.get(parts, 4).rlike(r"^[1-9][0-9]*\z")
    )
    return (
        F.when(ok, F.get(parts, 2).try_cast("int")),
        F.when(ok, F.get(parts, 4).try_cast("int")),
    )
