"""Dashboard pages: a main table and the side tables shown beside it.

Each page is returned as a ``Page`` of lazy DataFrames.  ``write_side_outputs``
writes the side tables to a folder so a page can be served from files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from pyspark.sql import functions as F

from swapyard.operators import live, meter, packs, slots


@dataclass
class Page:
    main: DataFrame
    sides: dict[str, DataFrame] = field(default_factory=dict)


def station_dashboard_live(history: DataFrame, stations: DataFrame) -> Page:
    """Live station page with the status-rule slot grid beside it."""
    return Page(live.station_dashboard_live(history, stations), {"slot_grid": slots.slot_grid_by_status(history, stations)})


def station_dashboard_stored(history: DataFrame, stations: DataFrame) -> Page:
    """Older live station page with the status-rule slot grid beside it."""
    return Page(live.station_dashboard_stored(history, stations), {"slot_grid": slots.slot_grid_by_status(history, stations)})


def station_dashboard_history(history: DataFrame, day, bms_id: str | None) -> Page:
    """History page of one UTC day: every station's meter series, the day's
    battery ids, closing readings, and a chosen pack's trace."""
    sides = {
        "battery_ids": packs.distinct_battery_ids(history, day),
        "closing_energy": meter.closing_energy(history, day),
    }
    if bms_id is not None:
        sides["battery_trace"] = packs.battery_trace(history, bms_id, day)
    return Page(meter.station_history(history, day), sides)


def archive_explorer(history: DataFrame, slot_analytics: DataFrame, day, bms_id: str | None) -> Page:
    """Archive tab of one UTC day: raw meter series with stored software
    energy, the day's slot history, valid pack ids and a chosen pack's
    timeline and summary."""
    sides = {
        "slot_history": packs.slot_history_day(slot_analytics, day),
        "valid_pack_ids": packs.valid_pack_ids(slot_analytics, day),
    }
    if bms_id is not None:
        sides["pack_timeline"] = packs.pack_timeline(slot_analytics, bms_id, day)
        sides["pack_summary"] = packs.pack_summary(slot_analytics, day, bms_id)
    return Page(meter.production_history(history, day), sides)


def control_room_live(live_state: DataFrame, stations: DataFrame) -> Page:
    """The second dashboard's live tab from a live-state snapshot
    (``station_id, entity, dcu_id, slot_id, seq, received_at, topic,
    payload``): station status, phase readings of the newest meter packet
    and the current-rule slot grid."""
    entity = F.col("entity")
    newest = live_state.groupBy("station_id").agg(
        F.max(F.when(entity == "meter", F.col("payload"))).alias("meter_payload"),
        F.max(F.when(entity == "heartbeat", F.col("payload"))).alias("heartbeat_payload"),
    )
    status = live.station_status(newest, stations, with_seconds=True).select(
        "station_id", "load_kw", "sw_kwh", "hw_kwh", "system", "uptime_s", "uptime_text"
    )
    phases = live.phases_of(
        live_state.filter(entity == "meter").select("station_id", "payload")
    )
    grid = slots.slot_grid_by_current_from_latest(live_state.filter(entity == "slot"), stations)
    return Page(status, {"phase_readings": phases, "slot_grid": grid})


def write_side_outputs(page: Page, folder: str) -> None:
    """Write each side table of a page under ``folder``."""
    for name, df in page.sides.items():
        df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}")
