"""Runnable jobs over a folder of telemetry tables.

Each function takes a ``SparkSession`` and a folder holding
``packets.parquet``, ``telemetry_history.parquet``, ``slot_analytics.parquet``
and ``stations.parquet``, and returns the job's result as a DataFrame.
Parameters a dashboard would ask for (a day, a pack, a time) default to
values read from the data: the newest day, the pack with most readings, the
newest packet time.  Jobs that must write (quarantine, side outputs, history)
write below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapyard.functions import json as J
from swapyard.functions.topics import is_meter, is_strict_slot
from swapyard.operators import consumption, delivery, energy, forecast, health, heartbeat, live, meter, packs, payload_keys, positions, report, slots
from swapyard.operators.efficiency import slot_efficiency_model as _efficiency_model
from swapyard.plans import dashboards
from swapyard.plans import ingest as ingest_plan
from swapyard.plans.archive import Archive
from swapyard.sources import packets as packet_source
from swapyard.sources.tables import on_day, read_history, read_table, table_path


def _history(spark, d):
    """The stored history table."""
    return read_table(spark, d, "telemetry_history")


def _packets_raw(spark, d):
    """Landed packets as they are, copies included."""
    return read_table(spark, d, "packets")


def _stations(spark, d):
    """The station list."""
    return read_table(spark, d, "stations")


def _analytics(spark, d):
    """The flat slot analytics readings."""
    return read_table(spark, d, "slot_analytics")


# Parameters read from the data -------------------------------------------------


def newest_meter_day(history: DataFrame):
    """The newest UTC day with a meter row: the page a dashboard opens on."""
    return history.filter(is_meter(F.col("topic"))).agg(F.max("event_date")).first()[0]


def busiest_history_pack(history: DataFrame) -> str | None:
    """The pack with the most readings on strict slot topics."""
    ids = history.filter(is_strict_slot(F.col("topic"))).select(J.string(J.parse(F.col("payload"), ("bms_id",)), "bms_id").alias("b"))
    row = ids.filter(slots.valid_pack_id(F.col("b"))).groupBy("b").count().orderBy(F.desc("count"), "b").first()
    return row[0] if row else None


def busiest_analytics_pack(slot_analytics: DataFrame) -> str | None:
    """The pack with the most slot analytics readings (ties by id)."""
    row = (
        slot_analytics.filter(slots.valid_pack_id(F.col("bms_id")))
        .groupBy("bms_id")
        .count()
        .orderBy(F.desc("count"), "bms_id")
        .first()
    )
    return row[0] if row else None


def newest_packet_time(packets: DataFrame):
    """Receipt time of the newest landed packet: the 'now' of a replayed feed."""
    return packets.agg(F.max("received_at")).first()[0]


def packet_time_span(packets: DataFrame):
    """First packet time floored to the minute, and last packet time."""
    row = packets.agg(F.min("received_at"), F.max("received_at")).first()
    start = row[0].replace(second=0, microsecond=0) if row[0] else None
    return start, row[1]


# Sources ------------------------------------------------------------------------


def read_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed packets under the SMN/# subscription, copies counted once, read with the declared schema."""
    return packet_source.read_packets(spark, table_path(tables_dir, "packets"))


def decode_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded packets; rejected ones are also written with their reason and
    raw bytes to a quarantine folder."""
    decoded = packet_source.decode_packets(read_packets(spark, tables_dir))
    _, rejected = packet_source.split_decoded(decoded)
    packet_source.write_quarantine(rejected, ingest_plan.run_folder(spark, "quarantine"))
    return packet_source.decoded_columns(decoded)


# Energy -------------------------------------------------------------------------


def gated_energy(spark, tables_dir):
    """Gap-gated software energy and its difference from the hardware register, per meter row."""
    return energy.gated_energy(_history(spark, tables_dir))


def ungated_energy(spark, tables_dir):
    """Software energy of the older logger: no gap limit, power held across outages."""
    return energy.ungated_energy(_history(spark, tables_dir))


def uptime_energy(spark, tables_dir):
    """Software energy of the second ingest path: current kW times the latest heartbeat uptime."""
    return energy.uptime_energy(_history(spark, tables_dir))


def station_energy_totals(spark, tables_dir):
    """Whole-history gated energy per station with row and interval counts."""
    return energy.station_energy_totals(_history(spark, tables_dir))


def daily_energy_balance(spark, tables_dir):
    """Per station-day gated energy added, closing totals and the hardware register change."""
    return energy.daily_energy_balance(_history(spark, tables_dir))


def energy_drift_alerts(spark, tables_dir):
    """Station-days whose software energy and hardware register drift apart by over 5 kWh."""
    return energy.energy_drift_alerts(_history(spark, tables_dir))


def stored_energy_audit(spark, tables_dir):
    """Stored software energy against the recomputed gated value, per station-day."""
    return energy.stored_energy_audit(_history(spark, tables_dir))


def recompute_history_energy(spark, tables_dir):
    """Recompute the gated energy keys of meter payloads in place, in a copy of
    the history partitioned by day; returns the rewritten table."""
    folder = ingest_plan.run_folder(spark, "recompute_history_energy")
    ingest_plan.write_history(_history(spark, tables_dir), folder)
    ingest_plan.recompute_history_in_place(spark, folder)
    return read_history(spark, folder)


def replay_ingest_batch(spark, tables_dir):
    """Replay all landed packets into a new history table (partitioned by
    day) and quarantine folder; returns the history written."""
    history, quarantine = ingest_plan.replay_ingest_batch(read_packets(spark, tables_dir))
    folder = ingest_plan.run_folder(spark, "replay_ingest_batch")
    ingest_plan.write_history(history, f"{folder}/history")
    quarantine.write.mode("overwrite").partitionBy("event_date").parquet(f"{folder}/quarantine")
    from swapyard.sources.tables import read_history

    return read_history(spark, f"{folder}/history")


# Meter series -------------------------------------------------------------------


def station_history(spark, tables_dir):
    """Meter series of every station (load kW, register kWh) with fallback keys, all days."""
    return meter.station_history(_history(spark, tables_dir))


def production_history(spark, tables_dir):
    """Raw meter series with stored software energy, no fallbacks or defaults, all days."""
    return meter.production_history(_history(spark, tables_dir))


def station_history_software(spark, tables_dir):
    """Meter series with the stored software energy and its older fallback keys, all days."""
    return meter.station_history(_history(spark, tables_dir), software=True)


def closing_energy(spark, tables_dir):
    """Hardware reading of each station-day's last meter row."""
    return meter.closing_energy(_history(spark, tables_dir))


def meter_sag(spark, tables_dir):
    """Station-days whose stored software energy exceeds the register by more than 5 kWh."""
    return meter.meter_sag(_history(spark, tables_dir))


def power_source_history(spark, tables_dir):
    """Generator or grid for every stored meter row."""
    return meter.power_source_history(_history(spark, tables_dir))


def meter_outages(spark, tables_dir):
    """Gaps of 5 s or more between consecutive meter rows, which add no gated energy."""
    return meter.meter_outages(_history(spark, tables_dir))


def meter_register_drops(spark, tables_dir):
    """Meter rows whose register reading fell below the previous one."""
    return meter.meter_register_drops(_history(spark, tables_dir))


def hourly_load_profile(spark, tables_dir):
    """Readings, mean and peak load per station and UTC hour."""
    return meter.hourly_load_profile(_history(spark, tables_dir))


def approx_load_quantiles_daily(spark, tables_dir):
    """Approximate median and 95th percentile load per station-day."""
    return meter.approx_load_quantiles_daily(_history(spark, tables_dir))


# Heartbeats ---------------------------------------------------------------------


def heartbeat_reboots(spark, tables_dir):
    """Heartbeats whose uptime dropped: controller reboots and their boot times."""
    return heartbeat.heartbeat_reboots(_history(spark, tables_dir))


def heartbeat_status_changes(spark, tables_dir):
    """First heartbeat and every change of reported system status per station."""
    return heartbeat.heartbeat_status_changes(_history(spark, tables_dir))


# Topics and slots ---------------------------------------------------------------


def route_topics(spark, tables_dir):
    """Topic kind (meter, heartbeat, slot, other) and strict slot match of every stored row."""
    return slots.route_topics(_history(spark, tables_dir))


def parse_slot_address(spark, tables_dir):
    """Rack and slot numbers parsed from every stored slot topic."""
    return slots.parse_slot_address(_history(spark, tables_dir))


def slot_state_history(spark, tables_dir):
    """Status-text and current-rule slot states of every stored slot reading."""
    return slots.slot_state_history(_history(spark, tables_dir)).drop("event_date")


def slot_state_mix_daily(spark, tables_dir):
    """Slot readings per state per station-day."""
    return slots.slot_state_mix_daily(_history(spark, tables_dir))


def slot_grid_by_status(spark, tables_dir):
    """The first dashboard's slot grid of every listed station."""
    return slots.slot_grid_by_status(_history(spark, tables_dir), _stations(spark, tables_dir))


def slot_grid_by_current(spark, tables_dir):
    """The second dashboard's slot grid of every listed station."""
    return slots.slot_grid_by_current(_history(spark, tables_dir), _stations(spark, tables_dir))


def latest_by_slot(spark, tables_dir):
    """Newest payload per station and parsed rack-slot address."""
    return slots.latest_by_slot(_history(spark, tables_dir))


def slot_activity_daily(spark, tables_dir):
    """Slot readings, occupied positions and distinct packs per station-day."""
    return slots.slot_activity_daily(_history(spark, tables_dir), _stations(spark, tables_dir))


# Live ---------------------------------------------------------------------------


def latest_by_topic(spark, tables_dir):
    """Newest whole payload per station and exact topic."""
    return live.latest_by_topic(_history(spark, tables_dir))


def phase_readings(spark, tables_dir):
    """Phase voltages and currents of each station's newest meter payload."""
    return live.phase_readings(_history(spark, tables_dir))


def station_dashboard_live(spark, tables_dir):
    """The live station page; its slot grid is written beside it."""
    page = dashboards.station_dashboard_live(_history(spark, tables_dir), _stations(spark, tables_dir))
    dashboards.write_side_outputs(page, ingest_plan.run_folder(spark, "station_dashboard_live"))
    return page.main


def station_dashboard_history(spark, tables_dir):
    """The history page of the newest meter day; battery ids, closing readings and the
    busiest pack's trace are written beside it."""
    history = _history(spark, tables_dir)
    day = newest_meter_day(history)
    page = dashboards.station_dashboard_history(history, day, busiest_history_pack(on_day(history, day)))
    dashboards.write_side_outputs(page, ingest_plan.run_folder(spark, "station_dashboard_history"))
    return page.main


def archive_explorer(spark, tables_dir):
    """The archive tab of the newest meter day; slot history, valid pack ids and the
    busiest pack's timeline and summary are written beside it."""
    history = _history(spark, tables_dir)
    analytics = _analytics(spark, tables_dir)
    day = newest_meter_day(history)
    page = dashboards.archive_explorer(history, analytics, day, busiest_analytics_pack(packs.on_utc_day_ts(analytics, day)))
    dashboards.write_side_outputs(page, ingest_plan.run_folder(spark, "archive_explorer"))
    return page.main


# Packs --------------------------------------------------------------------------


def battery_trace(spark, tables_dir):
    """Readings of the pack with most readings on strict slot topics, across stations."""
    history = _history(spark, tables_dir)
    return packs.battery_trace(history, busiest_history_pack(history))


def distinct_battery_ids(spark, tables_dir):
    """Battery ids seen per day on strict slot topics, placeholders kept."""
    return packs.distinct_battery_ids(_history(spark, tables_dir))


def slot_history_day(spark, tables_dir):
    """All flat slot readings in time order."""
    return packs.slot_history_day(_analytics(spark, tables_dir))


def valid_pack_ids(spark, tables_dir):
    """Valid pack ids per day in order of first appearance."""
    return packs.valid_pack_ids(_analytics(spark, tables_dir))


def pack_timeline(spark, tables_dir):
    """Slot analytics readings of the pack with most readings, in time order."""
    analytics = _analytics(spark, tables_dir)
    return packs.pack_timeline(analytics, busiest_analytics_pack(analytics))


def pack_summary(spark, tables_dir):
    """Peak SOC, last SOH and mean efficiency per valid pack and day."""
    return packs.pack_summary(_analytics(spark, tables_dir))


def pack_last_seen(spark, tables_dir):
    """Where and when each pack was last seen, with its reading count."""
    return packs.pack_last_seen(_history(spark, tables_dir))


def pack_slot_stays(spark, tables_dir):
    """Runs of consecutive readings of each pack at one station, rack and slot."""
    return packs.pack_slot_stays(_history(spark, tables_dir))


def pack_health_trend(spark, tables_dir):
    """First and last state of health per pack and their change."""
    return packs.pack_health_trend(_analytics(spark, tables_dir))


def slot_analytics_pack_day(spark, tables_dir):
    """Readings, distinct packs and mean efficiency per slot position and day."""
    return packs.slot_analytics_pack_day(_analytics(spark, tables_dir))


def approx_distinct_packs_daily(spark, tables_dir):
    """Estimated distinct valid packs per station-day from mergeable sketches."""
    return packs.approx_distinct_packs_daily(_analytics(spark, tables_dir))


def slot_efficiency_model(spark, tables_dir):
    """Every slot reading with a learnt efficiency, filled where it is missing."""
    return _efficiency_model(_analytics(spark, tables_dir))


# Landing zone and health --------------------------------------------------------


def duplicate_deliveries(spark, tables_dir):
    """Packets landed more than once, with their copy counts."""
    return delivery.duplicate_deliveries(_packets_raw(spark, tables_dir))


def late_packets(spark, tables_dir):
    """Packets received before a packet that landed earlier, and by how much."""
    return delivery.late_packets(_packets_raw(spark, tables_dir))


def double_stored_packets(spark, tables_dir):
    """Pairs of meter rows stored twice by two ingest paths."""
    return delivery.double_stored_packets(_history(spark, tables_dir))


def topic_traffic_daily(spark, tables_dir):
    """Packets received, accepted and rejected per station, day and topic kind."""
    return delivery.topic_traffic_daily(_packets_raw(spark, tables_dir))


def ingest_health(spark, tables_dir):
    """Received, accepted, rejected and stored counts per station, with the newest packet time."""
    return health.ingest_health(_packets_raw(spark, tables_dir), _history(spark, tables_dir))


def logger_health(spark, tables_dir):
    """The logger's health figures per station as of the newest packet."""
    p = _packets_raw(spark, tables_dir)
    return health.logger_health(p, _history(spark, tables_dir), newest_packet_time(p))


def logger_watchdog(spark, tables_dir):
    """Watchdog ticks every 30 s over the whole landed period."""
    p = _packets_raw(spark, tables_dir)
    start, end = packet_time_span(p)
    return health.logger_watchdog(p, start, end)


def stalled_stations(spark, tables_dir):
    """Listed stations silent for the 30 s before the newest packet."""
    p = _packets_raw(spark, tables_dir)
    return health.stalled_stations(p, _stations(spark, tables_dir), newest_packet_time(p))


def generator_runtime_daily(spark, tables_dir):
    """Meter rows, generator rows and generator seconds per station-day."""
    return meter.generator_runtime_daily(_history(spark, tables_dir))


def pack_charge_sessions(spark, tables_dir):
    """Charging sessions of each pack by the current rule."""
    return packs.pack_charge_sessions(_history(spark, tables_dir))


# Operations ---------------------------------------------------------------------


def battery_swaps(spark, tables_dir):
    """Every battery swap at a slot position."""
    return positions.battery_swaps(_history(spark, tables_dir))


def slot_fault_episodes(spark, tables_dir):
    """Runs of fault readings at a slot position, for maintenance."""
    return positions.slot_fault_episodes(_history(spark, tables_dir))


def phase_balance_hourly(spark, tables_dir):
    """Mean phase currents and load imbalance per station and hour."""
    return meter.phase_balance_hourly(_history(spark, tables_dir))


def fleet_daily_report(spark, tables_dir):
    """Energy, load, metered time, reboots, swaps and faults per station and day."""
    return report.fleet_daily_report(_history(spark, tables_dir), _stations(spark, tables_dir))


def station_dashboard_stored(spark, tables_dir):
    """The older live station page; its slot grid is written beside it."""
    page = dashboards.station_dashboard_stored(_history(spark, tables_dir), _stations(spark, tables_dir))
    dashboards.write_side_outputs(page, ingest_plan.run_folder(spark, "station_dashboard_stored"))
    return page.main


def clean_history(spark, tables_dir):
    """History without packets stored twice; the rows left out are written beside it."""
    folder = ingest_plan.run_folder(spark, "clean_history")
    ingest_plan.clean_history(_history(spark, tables_dir), folder)
    return read_history(spark, f"{folder}/history")


def archive_merge(spark, tables_dir):
    """Merge all landed packets into an archive of the stored history; returns the archive."""
    archive = Archive(spark, ingest_plan.run_folder(spark, "archive_merge"))
    archive.merge(_history(spark, tables_dir))
    archive.merge_packets(read_packets(spark, tables_dir))
    return archive.read()


# Planning -----------------------------------------------------------------------


def station_load_forecast(spark, tables_dir):
    """Expected mean load of every station for each hour of the coming week."""
    folder = ingest_plan.run_folder(spark, "station_load_forecast")
    forecast.hourly_load(_history(spark, tables_dir)).write.parquet(folder)
    return forecast.station_load_forecast(spark.read.schema("station_id string, hour timestamp, kw double").parquet(folder))


def hourly_consumption(spark, tables_dir):
    """Consumption per station and hour by the hardware register, outages included."""
    return consumption.hourly_consumption(_history(spark, tables_dir))


def payload_key_history(spark, tables_dir):
    """Which keys payloads carry, in which JSON types and since when."""
    accepted = packet_source.decode_packets(read_packets(spark, tables_dir)).where("accepted")
    return payload_keys.payload_key_history(_history(spark, tables_dir), accepted)
