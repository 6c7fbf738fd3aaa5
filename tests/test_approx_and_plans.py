"""Approximate aggregates within their bounds; plan properties; in-place
rewrite of the history table."""

import json
import math

import pytest
from pyspark.sql import functions as F

from swapyard.operators import meter, packs
from swapyard.plans import ingest, jobs
from swapyard.sources.tables import read_history, read_table
from tests.conftest import data_dir


def test_approx_distinct_packs_within_bounds(spark):
    sa = read_table(spark, data_dir("sf0.1"), "slot_analytics")
    got = {(r.station_id, r.day): r.packs for r in packs.approx_distinct_packs_daily(sa).collect()}
    valid = F.when(F.col("bms_id").isNotNull() & (F.col("bms_id") != "") & (F.col("bms_id") != "Unknown"), F.col("bms_id"))
    exact = sa.groupBy("station_id", F.to_date(F.col("created_at")).alias("day")).agg(F.count_distinct(valid).alias("n"))
    for r in exact.collect():
        g = got[(r.station_id, r.day)]
        if r.n < 100:
            assert g == r.n
        else:
            assert abs(g - r.n) <= round(0.05 * r.n)


def test_small_pack_counts_are_exact_in_very_many_groups(spark):
    """99 packs in each of 40,000 station-days, and days without a valid one."""
    rows = spark.range(40_000 * 99).select(
        F.concat(F.lit("S"), F.floor(F.col("id") / 99)).alias("station_id"),
        F.timestamp_micros(F.lit(0)).alias("created_at"),
        F.concat(F.lit("P"), F.col("id")).alias("bms_id"),
    )
    assert packs.approx_distinct_packs_daily(rows).groupBy("packs").count().collect() == [(99, 40_000)]
    assert [r.packs for r in packs.approx_distinct_packs_daily(rows.limit(3).withColumn("bms_id", F.lit("Unknown"))).collect()] == [0]


def test_approx_quantiles_within_rank_bound(spark):
    h = read_table(spark, data_dir("sf0.01"), "telemetry_history")
    got = {(r.station_id, r.event_date): r for r in meter.approx_load_quantiles_daily(h).collect()}
    series = meter.station_history(h, sort=False).join(h.select("station_id", "seq", "event_date"), ["station_id", "seq"])
    values = series.filter(F.col("p_total_kw").isNotNull()).groupBy("station_id", "event_date").agg(
        F.sort_array(F.collect_list("p_total_kw")).alias("v")
    )
    for r in values.collect():
        g, v, n = got[(r.station_id, r.event_date)], r.v, len(r.v)
        assert g.readings == n
        for q, est in ((0.5, g.p50_kw), (0.95, g.p95_kw)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v[lo - 1] <= est <= v[hi - 1]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_prunes_partitions(spark, tmp_path):
    h = read_table(spark, data_dir("sf0.001"), "telemetry_history")
    path = str(tmp_path / "history")
    ingest.write_history(h, path)
    day = h.agg(F.max("event_date")).first()[0]
    plan = _plan(meter.station_history(read_history(spark, path), day=day))
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date" in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,SMN/EDU)]" in plan


@pytest.mark.parametrize(
    "name", ["gated_energy", "uptime_energy", "station_history", "slot_grid_by_status", "late_packets", "pack_slot_stays", "topic_traffic_daily"]
)
def test_batch_plans_stay_in_the_jvm(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_energy_window_is_never_keyed_by_station_alone(spark):
    plan = _plan(jobs.gated_energy(spark, data_dir("sf0.001")))
    windows = [line for line in plan.splitlines() if "Window [" in line and "created_at" in line]
    assert windows and all("_ebucket" in line for line in windows)


def test_recompute_in_place_is_idempotent(spark, tmp_path):
    h = read_table(spark, data_dir("sf0.001"), "telemetry_history")
    path = str(tmp_path / "history")
    ingest.write_history(h, path)
    before = {(r.station_id, r.seq): r for r in read_history(spark, path).collect()}
    ingest.recompute_history_in_place(spark, path)
    once = {(r.station_id, r.seq): r for r in read_history(spark, path).collect()}
    ingest.recompute_history_in_place(spark, path)
    twice = {(r.station_id, r.seq): r for r in read_history(spark, path).collect()}
    assert once.keys() == before.keys() == twice.keys()
    for k, r in once.items():
        assert json.loads(r.payload) == json.loads(twice[k].payload)
        if r.topic != "SMN/EDU":
            assert r.payload == before[k].payload
    want = {(r.station_id, r.seq): r.sw_kwh for r in jobs.gated_energy(spark, data_dir("sf0.001")).collect()}
    for k, r in once.items():
        if r.topic == "SMN/EDU":
            got = json.loads(r.payload).get("sw_calculated_energy")
            assert (got is None) == (want[k] is None)
            if got is not None:
                assert abs(got - want[k]) < 1e-9


def test_subscription_filter_reaches_the_scan(spark):
    plan = _plan(jobs.read_packets(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "StringStartsWith(topic,SMN/)" in scan and "EqualTo(topic,SMN)" in scan


def test_payload_parse_reads_only_needed_keys(spark):
    plan = _plan(jobs.station_history(spark, data_dir("sf0.001")))
    parse = [line for line in plan.splitlines() if "from_json" in line][0]
    assert "p_total" in parse and "hw_energy" in parse and "bms_id" not in parse and "uptime" not in parse


def test_no_cartesian_or_python_in_any_batch_job(spark):
    import inspect

    writers = {"decode_packets", "replay_ingest_batch", "station_dashboard_live", "station_dashboard_history", "archive_explorer"}
    names = [
        n
        for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == jobs.__name__ and list(inspect.signature(f).parameters) == ["spark", "tables_dir"]
    ]
    assert len(names) > 50
    for n in names:
        if n in writers:
            continue
        plan = _plan(getattr(jobs, n)(spark, data_dir("sf0.001")))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython"):
            assert bad not in plan, (n, bad)
