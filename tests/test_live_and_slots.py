"""Station status, phases, slot grids and slot states."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from swapyard.operators import live, slots
from tests.conftest import history_df

STATIONS_DDL = "station_id string, site_name string, racks int, slots_per_rack int, commissioned_at timestamp"


def _stations(spark, ids, racks=1):
    t = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, None, racks, 12, t) for i in ids], STATIONS_DDL)


def test_station_status_hand_case(spark):
    h = history_df(
        spark,
        [
            (0, "SMN/EDU", '{"p_total":3600,"energy":1234,"gen1_mask":3,"v1":230,"i1":5}'),
            (1, "SMN/HEARTBEAT", '{"uptime":90061,"system":"ONLINE"}'),
        ],
    ).unionByName(history_df(spark, [(0, "SMN/DCU/1/SLOT/1", '{"soc":5}')], station="T"))
    rows = {r.station_id: r for r in live.station_dashboard_live(h, _stations(spark, ["S", "T"])).collect()}
    s = rows["S"]
    assert (s.load_kw, s.hw_kwh, s.uptime_text, s.power_source, s.system) == (3.6, 1.234, "1d 1h 1m", "GRID UTILITY ACTIVE", "ONLINE")
    assert s.sw_kwh == pytest.approx(90.061)
    t = rows["T"]
    assert (t.load_kw, t.hw_wh, t.uptime_s, t.uptime_text, t.system, t.sw_kwh) == (0.0, 0.0, 0, "0d 0h 0m", "OFFLINE", 0.0)
    phases = sorted((r.phase, r.voltage, r.current) for r in live.phase_readings(h).collect())
    assert phases == [(1, 230.0, 5.0), (2, 0.0, 0.0), (3, 0.0, 0.0)]


def test_empty_meter_payload_has_no_phases(spark):
    h = history_df(spark, [(0, "SMN/EDU", '{"v1":1}'), (1, "SMN/EDU", "{ }")])
    assert live.phase_readings(h).count() == 0


def test_slot_grids_hand_case(spark):
    h = history_df(
        spark,
        [
            (0, "SMN/DCU/1/SLOT/1", '{"status":"CHARGING","bms_i":0.5,"bms_id":"PACK-LFP-2024-15"}'),
            (1, "SMN/DCU/1/SLOT/2", '{"status":"DISCHARGING","bms_i":-3}'),
            (2, "SMN/DCU/1/SLOT/3", '{"status":"CHARGING_FAULT","bms_i":0.75}'),
            (3, "SMN/DCU/1/SLOT/4", "{}"),
            (4, "SMN/DCU/1/SLOT/13", '{"status":"CHARGING","bms_i":2}'),
            (5, "SMN/DCU/01/SLOT/05", '{"status":"CHARGING","bms_i":2}'),
        ],
    )
    st = _stations(spark, ["S"])
    by_status = {r.slot: r for r in slots.slot_grid_by_status(h, st).collect()}
    by_current = {r.slot: r for r in slots.slot_grid_by_current(h, st).collect()}
    assert len(by_status) == 12 and len(by_current) == 12
    assert [by_status[i].state for i in (1, 2, 3, 4, 5, 6)] == ["charging", "charging", "fault", "standby", "empty", "empty"]
    assert [by_current[i].state for i in (1, 2, 3, 4, 5, 6)] == ["standby", "standby", "charging", "standby", "charging", "empty"]
    assert by_status[1].short_id == "15" and by_current[1].short_id == "PACK-LFP-202"
    assert by_status[1].label == "SLOT 01" and by_status[4].soc == 0.0 and by_status[6].soc is None
    assert by_status[4].short_id == "" and by_current[4].short_id == "---"


def test_parse_slot_address_examples(spark):
    topics = ["SMN/DCU/01/SLOT/07", "SMN/DCU/R2/SLOT/4", "SMN/DCU/3/SLOT/", "SMN/DCU/1/SLOT/4/ALARM", "SMN/EDU"]
    h = history_df(spark, [(i, t, "{}") for i, t in enumerate(topics)])
    got = {r.topic: (r.dcu_id, r.slot_id) for r in slots.parse_slot_address(h).collect()}
    assert got == {"SMN/DCU/01/SLOT/07": (1, 7), "SMN/DCU/R2/SLOT/4": (None, 4), "SMN/DCU/3/SLOT/": (3, None), "SMN/DCU/1/SLOT/4/ALARM": (1, 4)}


def test_route_topics(spark):
    topics = ["SMN/EDU", "smn/edu", "SMN/EDU/", "SMN/HEARTBEAT", "SMN/DCU/1/SLOT/4/ALARM", "SMN/LOG", "SMN/DCU//SLOT/"]
    h = history_df(spark, [(i, t, "{}") for i, t in enumerate(topics)])
    got = {r.topic: (r.kind, r.strict_slot) for r in slots.route_topics(h).collect()}
    assert got["SMN/EDU"] == ("meter", False) and got["smn/edu"] == ("other", False) and got["SMN/EDU/"] == ("other", False)
    assert got["SMN/DCU/1/SLOT/4/ALARM"] == ("slot", True) and got["SMN/DCU//SLOT/"] == ("slot", True)


def test_slot_states(spark):
    h = history_df(spark, [(0, "SMN/DCU/1/SLOT/1", '{"status":"charging","bms_i":"x"}'), (1, "SMN/DCU/1/SLOT/2", '{"status":5,"bms_i":0.51}')])
    got = sorted((r.status_state, r.current_state, r.bms_i) for r in slots.slot_state_history(h).collect())
    assert got == [("standby", "charging", 0.51), ("standby", "standby", None)]


def test_stored_software_variant_and_last_row(spark):
    from swapyard.operators.ordering import last_row

    h = history_df(
        spark,
        [
            (0, "SMN/EDU", '{"p_total":1000,"sw_energy":4.5}'),
            (1, "SMN/HEARTBEAT", '{"uptime":3600}'),
            (2, "SMN/EDU", '{"p_total":2000,"sw_calculated_energy":null,"sw":7.25}'),
        ],
    )
    st = _stations(spark, ["S"])
    live_kwh = live.station_status(live.newest_meter_and_heartbeat(h), st).first().sw_kwh
    # The stored figure is that of the newest meter row alone: here null, one row earlier missing.
    assert (live_kwh, live.station_dashboard_stored(h, st).first().sw_kwh) == (2.0, None)
    assert live.station_dashboard_stored(h.filter("seq < 3"), st).first().sw_kwh == 0.0
    stored = history_df(spark, [(0, "SMN/EDU", '{"p_total":1000,"sw_calculated_energy":"7.25"}')])
    assert live.station_dashboard_stored(stored, st).first().sw_kwh == 7.25
    newest = last_row(h, ["station_id", "topic"]).orderBy("topic").collect()
    assert [(r.topic, r.seq) for r in newest] == [("SMN/EDU", 3), ("SMN/HEARTBEAT", 2)]


def _python_address(topic):
    """Rack and slot by the parsing rule, stated in plain Python."""
    import re

    parts = topic.split("/")

    def part(i):
        if i < len(parts) and re.fullmatch(r"[+-]?[0-9]+", parts[i]):
            v = int(parts[i])
            return v if -(2**31) <= v < 2**31 else None
        return None

    return part(2), part(4)


def test_slot_address_matches_python_rule(spark):
    import random

    rnd = random.Random(5)
    pieces = ["SMN", "DCU", "SLOT", "1", "01", "007", "12", "13", "-3", "+4", "R2", "", "x1", "99999999999", "ALARM", "0"]
    topics = set()
    while len(topics) < 400:
        topics.add("/".join(rnd.choice(pieces) for _ in range(rnd.randrange(1, 7))) + ("SLOT" if rnd.random() < 0.3 else ""))
    from swapyard.functions.topics import slot_address

    df = spark.createDataFrame([(t,) for t in sorted(topics)], "topic string")
    rack, slot = slot_address(F.col("topic"))
    got = {r.topic: (r.rack, r.slot) for r in df.select("topic", rack.alias("rack"), slot.alias("slot")).collect()}
    assert got == {t: _python_address(t) for t in topics}
