"""Swaps, faults, phase balance, the daily report and the cleaned archive,
on small histories made up for the tests."""

import datetime as dt

import pytest

from swapyard.operators import meter, positions, report
from swapyard.plans import ingest, jobs
from swapyard.sources.tables import read_history
from tests.conftest import data_dir, history_df

SLOT = "SMN/DCU/1/SLOT/1"
READINGS = [
    (0, SLOT, '{"bms_id":"a ","soc":"10","status":"IDLE"}'),
    (1, SLOT, '{"bms_id":"A","soc":20,"status":"FAULT 2"}'),
    (2, SLOT, '{"bms_id":"Unknown","status":"FAULT 1"}'),
    (15, SLOT, '{"bms_id":"b","soc":"x","status":"FAULT 1"}'),
    (16, SLOT, '{"bms_id":"B"}'),
    (17, "SMN/DCU/01/SLOT/01", '{"bms_id":"A","soc":50,"status":"FAULT"}'),
    (18, "SMN/DCU/1/SLOT", '{"bms_id":"C","status":"FAULT"}'),
    (19, "SMN/DCU/1/SLOT/2", '{"bms_id":7,"status":null}'),
]


@pytest.mark.parametrize("bucket_s", [1, 3600])
def test_battery_swaps(spark, bucket_s):
    got = positions.battery_swaps(history_df(spark, READINGS), bucket_s).orderBy("inserted_seq").collect()
    assert [(r.removed_id, r.removed_soc, r.inserted_id, r.inserted_seq, r.inserted_soc) for r in got] == [
        ("A", 20.0, "B", 4, None),
        ("B", None, "A", 6, 50.0),
    ]


@pytest.mark.parametrize("bucket_s", [1, 3600])
def test_fault_episodes(spark, bucket_s):
    got = positions.slot_fault_episodes(history_df(spark, READINGS), bucket_s).orderBy("start_seq").collect()
    assert [(r.start_seq, r.readings, r.faults, r.packs) for r in got] == [(2, 3, ["FAULT 1", "FAULT 2"], ["A", "B"]), (6, 1, ["FAULT"], ["A"])]
    assert [r.ended_at is None for r in got] == [False, True]
    assert (got[0].ended_at - got[0].started_at, got[0].last_fault_at - got[0].started_at) == (dt.timedelta(seconds=15), dt.timedelta(seconds=14))


def test_phase_balance(spark):
    rows = ['{"i1":10,"i2":"10","i3":13}', '{"i1":0,"i2":0,"i3":0}', '{"i1":1,"i2":1}', '{"i1":1,"i2":1,"i3":"x"}']
    row = meter.phase_balance_hourly(history_df(spark, [(i, "SMN/EDU", p) for i, p in enumerate(rows)])).first()
    assert (row.readings, row.i1_mean, row.i3_mean) == (2, 5.0, 6.5)
    assert row.imbalance_mean_pct == row.imbalance_max_pct == pytest.approx(200 / 11)


def test_daily_report_covers_silent_stations(spark):
    metered = [(20, "SMN/EDU", '{"p_total":3600000}'), (22.5, "SMN/EDU", "{}"), (40, "SMN/EDU", '{"p_total":null}')]
    stations = spark.createDataFrame([("S",), ("silent",)], "station_id string")
    got = {(r.station_id, r.event_date.day): tuple(r)[2:] for r in report.fleet_daily_report(history_df(spark, READINGS + metered), stations).collect()}
    assert got == {
        ("S", 1): (0.0, None, 0.0, 0, 0, 1),
        ("S", 2): (2.5, 3600.0, 2.5, 0, 2, 1),
        ("silent", 1): (0.0, None, 0.0, 0, 0, 0),
        ("silent", 2): (0.0, None, 0.0, 0, 0, 0),
    }


def test_daily_report_adds_up(spark):
    tables = data_dir("sf0.001")
    days = jobs.fleet_daily_report(spark, tables).toPandas()
    for name, events in (("reboots", jobs.heartbeat_reboots), ("swaps", jobs.battery_swaps), ("fault_episodes", jobs.slot_fault_episodes)):
        assert days[name].sum() == events(spark, tables).count()


def test_clean_history(spark, tmp_path):
    rows = [
        (0, "SMN/EDU", '{"p_total":1,"sw":2}'),  # copy of the next row
        (1, "SMN/EDU", '{"energy_difference":0,"p_total":1.0}'),
        (2.1, "SMN/EDU", '{"p_total":1}'),  # too late for a copy
        (2.2, "SMN/EDU", '{"p_total":1}'),  # no logged row beside it
        (3, SLOT, '{"soc":1,"bms_id":"A"}'),
        (4, SLOT, '{"bms_id":"A", "soc":1.0}'),  # copy
        (5, SLOT, '{"bms_id":"A","soc":1}'),  # copy of a copy
        (5, "SMN/DCU/01/SLOT/1", '{"bms_id":"A","soc":1}'),
        (6.5, SLOT, '{"bms_id":"A","soc":1}'),
    ]
    ingest.clean_history(history_df(spark, rows), f"{tmp_path}/first")
    clean = read_history(spark, f"{tmp_path}/first/history")
    assert sorted(r.seq for r in clean.collect()) == [2, 3, 4, 5, 8, 9]
    assert sorted(r.seq for r in read_history(spark, f"{tmp_path}/first/removed").collect()) == [1, 6, 7]
    ingest.clean_history(clean, f"{tmp_path}/second")
    assert read_history(spark, f"{tmp_path}/second/history").count() == 6
