"""Charging slots: topic routing, addresses, slot states and live grids.

Two dashboards disagree on slot state:

* by status text: ``fault`` if the status contains ``FAULT``, else
  ``charging`` if it contains ``CHARGING`` (so ``DISCHARGING`` counts), else
  ``standby``; case-sensitive;
* by current: ``charging`` when ``bms_i`` (0 if missing) is strictly above
  0.5 A, else ``standby``; no fault state.

They also disagree on addresses: the first matches the exact topic
``SMN/DCU/{rack}/SLOT/{slot}``, the second parses the numbers out of any slot
topic, so ``SMN/DCU/01/SLOT/07`` is slot 7 of rack 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapyard.functions import json as J
from swapyard.functions.text import short_id_after_dash, short_id_prefix, slot_label
from swapyard.functions.topics import canonical_slot_address, is_loose_slot, is_strict_slot, slot_address, topic_kind

CHARGING_CURRENT_A = 0.5
NEWEST = ("created_at", "seq")


def status_state(status: Column) -> Column:
    """Slot state from the status text: fault, charging or standby."""
    return (
        F.when(status.contains("FAULT"), F.lit("fault"))
        .when(status.contains("CHARGING"), F.lit("charging"))
        .otherwise(F.lit("standby"))
    )


def current_state(bms_i: Column, threshold: float = CHARGING_CURRENT_A) -> Column:
    """Slot state from the current: charging above the threshold, else standby."""
    return F.when(bms_i > F.lit(threshold), F.lit("charging")).otherwise(F.lit("standby"))


def route_topics(history: DataFrame) -> DataFrame:
    """Topic kind and strict slot match of every stored row."""
    topic = F.col("topic")
    return history.select("station_id", "seq", "topic", topic_kind(topic).alias("kind"), is_strict_slot(topic).alias("strict_slot"))


def slot_rows(history: DataFrame) -> DataFrame:
    """Slot rows by the first-match rule, with ``dcu_id`` and ``slot_id``
    parsed from the topic (NULL when a part is missing or not a number)."""
    rack, slot = slot_address(F.col("topic"))
    return history.filter(is_loose_slot(F.col("topic"))).withColumn("dcu_id", rack).withColumn("slot_id", slot)


def parse_slot_address(history: DataFrame) -> DataFrame:
    """Rack and slot numbers of every stored slot row."""
    return slot_rows(history).select("station_id", "seq", "topic", "dcu_id", "slot_id")


def slot_state_history(history: DataFrame) -> DataFrame:
    """Both slot-state rules for every stored slot reading."""
    s = history.filter(is_loose_slot(F.col("topic"))).withColumn("_v", J.parse(F.col("payload"), ("bms_i", "status")))
    bms_i = J.number_or(F.col("_v"), "bms_i", 0.0)
    return s.select(
        "station_id",
        "seq",
        "created_at",
        "event_date",
        bms_i.alias("bms_i"),
        status_state(J.string(F.col("_v"), "status")).alias("status_state"),
        current_state(bms_i).alias("current_state"),
    )


def slot_state_mix_daily(history: DataFrame) -> DataFrame:
    """Slot readings per status-text state, and those charging by current, per station-day."""
    s = slot_state_history(history)
    return s.groupBy("station_id", "event_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("status_state") == "charging").alias("charging"),
        F.count_if(F.col("status_state") == "standby").alias("standby"),
        F.count_if(F.col("status_state") == "fault").alias("fault"),
        F.count_if(F.col("current_state") == "charging").alias("current_charging"),
    )


def station_grid(stations: DataFrame) -> DataFrame:
    """Every (station, rack, slot) position of the station list."""
    return stations.select(
        "station_id",
        F.explode(F.sequence(F.lit(1), F.col("racks"))).alias("rack"),
        "slots_per_rack",
    ).select("station_id", "rack", F.explode(F.sequence(F.lit(1), F.col("slots_per_rack"))).alias("slot"))


def _newest_payload_per_position(rows: DataFrame) -> DataFrame:
    """Newest payload per (station, rack, slot).  ``max_by`` aggregates
    partially before the shuffle, so a busy station costs one row per
    position and task."""
    return rows.groupBy("station_id", "rack", "slot").agg(
        F.max_by(F.struct("seq", "created_at", "topic", "payload"), F.struct(*NEWEST)).alias("_newest")
    )


def slot_grid_by_status(history: DataFrame, stations: DataFrame) -> DataFrame:
    """The first dashboard's slot grid: every position of every listed
    station with its newest exactly-addressed payload and status-text state."""
    rack, slot = canonical_slot_address(F.col("topic"))
    rows = history.filter(is_strict_slot(F.col("topic"))).withColumn("rack", rack).withColumn("slot", slot)
    rows = rows.filter(F.col("rack").isNotNull())
    newest = _newest_payload_per_position(rows)
    g = station_grid(stations).join(newest, ["station_id", "rack", "slot"], "left")
    v = J.parse(F.col("_newest.payload"), J.SLOT_KEYS)
    g = g.withColumn("_v", v)
    matched = F.col("_newest").isNotNull()
    bms_id = J.text(F.col("_v"), "bms_id")

    def num(key):
        return F.when(matched, J.number_or(F.col("_v"), key, 0.0))

    return g.select(
        "station_id",
        "rack",
        "slot",
        slot_label(F.col("slot")).alias("label"),
        F.when(matched, status_state(J.string(F.col("_v"), "status"))).otherwise(F.lit("empty")).alias("state"),
        F.when(matched, bms_id).alias("bms_id"),
        F.when(matched, short_id_after_dash(bms_id)).alias("short_id"),
        num("soc").alias("soc"),
        num("bms_v").alias("bms_v"),
        num("bms_i").alias("bms_i"),
        num("bms_temp").alias("bms_temp"),
    )


def slot_grid_by_current_from_latest(latest: DataFrame, stations: DataFrame) -> DataFrame:
    """The second dashboard's grid from the newest payload per parsed
    position (``station_id, dcu_id, slot_id, payload``)."""
    newest = latest.select(
        "station_id", F.col("dcu_id").alias("rack"), F.col("slot_id").alias("slot"), F.struct("payload").alias("_newest")
    )
    g = station_grid(stations).join(newest, ["station_id", "rack", "slot"], "left")
    g = g.withColumn("_v", J.parse(F.col("_newest.payload"), J.SLOT_KEYS))
    matched = F.col("_newest").isNotNull()
    bms_i = J.number_or(F.col("_v"), "bms_i", 0.0)
    bms_id = J.text(F.col("_v"), "bms_id")

    def num(key):
        return F.when(matched, J.number_or(F.col("_v"), key, 0.0))

    return g.select(
        "station_id",
        "rack",
        "slot",
        F.when(matched, current_state(bms_i)).otherwise(F.lit("empty")).alias("state"),
        F.when(matched, bms_id).alias("bms_id"),
        F.when(matched, short_id_prefix(bms_id)).alias("short_id"),
        num("soc").alias("soc"),
        num("bms_v").alias("bms_v"),
        num("bms_i").alias("bms_i"),
        num("bms_temp").alias("bms_temp"),
    )


def latest_by_slot(history: DataFrame) -> DataFrame:
    """Newest payload per station and parsed (rack, slot); off-grid numbers
    are kept, unparsable addresses dropped."""
    rows = slot_rows(history).filter(F.col("dcu_id").isNotNull() & F.col("slot_id").isNotNull())
    newest = rows.groupBy("station_id", "dcu_id", "slot_id").agg(
        F.max_by(F.struct("seq", "created_at", "topic", "payload"), F.struct(*NEWEST)).alias("_n")
    )
    return newest.select("station_id", "dcu_id", "slot_id", "_n.seq", "_n.created_at", "_n.topic", "_n.payload")


def slot_grid_by_current(history: DataFrame, stations: DataFrame) -> DataFrame:
    """The second dashboard's slot grid: newest payload per parsed position,
    charging when the current exceeds 0.5 A."""
    return slot_grid_by_current_from_latest(latest_by_slot(history), stations)


def valid_pack_id(bms_id: Column) -> Column:
    """Pack ids that name a pack: not NULL, not empty, not ``Unknown``."""
    return bms_id.isNotNull() & (bms_id != "") & (bms_id != "Unknown")


def slot_activity_daily(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station-day: slot readings on the station's grid, distinct
    occupied positions and distinct valid packs."""
    rows = slot_rows(history).filter(F.col("dcu_id").isNotNull() & F.col("slot_id").isNotNull())
    rows = rows.join(stations.select("station_id", "racks", "slots_per_rack"), "station_id")
    rows = rows.filter(
        (F.col("dcu_id") >= 1)
        & (F.col("dcu_id") <= F.col("racks"))
        & (F.col("slot_id") >= 1)
        & (F.col("slot_id") <= F.col("slots_per_rack"))
    )
    bms = J.text(J.parse(F.col("payload"), ("bms_id",)), "bms_id")
    rows = rows.select("station_id", "event_date", "dcu_id", "slot_id", F.when(valid_pack_id(bms), bms).alias("pack"))
    return rows.groupBy("station_id", "event_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("dcu_id", "slot_id").alias("positions"),
        F.count_distinct("pack").alias("packs"),
    )
