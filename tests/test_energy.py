"""Software energy: hand-computed cases, bucket independence, a brute-force
comparison and the streaming folds."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from swapyard.operators import energy
from swapyard.streaming import folds
from tests.conftest import history_df

# Meter packets of one station around midnight (seconds after 23:59:50).
MIDNIGHT_METER = [
    (0, '{"p_total":36000,"energy":0}'),
    (2, '{"p_total":72000,"energy":10}'),
    (7, '{"p_total":18000,"energy":50}'),
    (11, '{"energy":60}'),
    (12, '{"p_total":90000}'),
    (12, '{"p_total":"36000","energy":70}'),
    (15, '{"p_total":-36000,"energy":80}'),
    (16, '{"p_total":0,"energy":80}'),
]
MIDNIGHT_GATED = [0, 0.02, 0.02, 0.04, 0.04, 0.04, 0.07, 0.06]
MIDNIGHT_DIFF = [0, 0.01, -0.03, -0.02, 0.04, -0.03, -0.01, -0.02]
MIDNIGHT_UNGATED = [0, 0.02, 0.12, 0.14, 0.14, 0.14, 0.17, 0.16]


def _midnight_meter(spark):
    return history_df(spark, [(t, "SMN/EDU", p) for t, p in MIDNIGHT_METER])


@pytest.mark.parametrize("bucket_s", [1, 3, 600, 86400])
def test_gated_hand_case_any_bucket(spark, bucket_s):
    rows = energy.gated_energy(_midnight_meter(spark), bucket_s=bucket_s).orderBy("seq").collect()
    assert [r.sw_kwh for r in rows] == pytest.approx(MIDNIGHT_GATED)
    assert [r.energy_difference for r in rows] == pytest.approx(MIDNIGHT_DIFF)


def test_ungated_hand_case(spark):
    rows = energy.ungated_energy(_midnight_meter(spark), bucket_s=2).orderBy("seq").collect()
    assert [r.sw_kwh for r in rows] == pytest.approx(MIDNIGHT_UNGATED)


def test_closing_and_daily_balance(spark):
    rows = energy.daily_energy_balance(_midnight_meter(spark)).orderBy("event_date").collect()
    assert [r.hw_close_kwh for r in rows] == pytest.approx([0.05, 0.08])
    assert [r.sw_close_kwh for r in rows] == pytest.approx([0.02, 0.06])
    assert [r.sw_added_kwh for r in rows] == pytest.approx([0.02, 0.04])


def test_unusable_power_skips_row(spark):
    h = history_df(spark, [(0, "SMN/EDU", '{"p_total":3600}'), (1, "SMN/EDU", '{"p_total":"x"}'), (2, "SMN/EDU", '{"p_total":null}'), (3, "SMN/EDU", '{"p_total":0}')])
    rows = energy.gated_energy(h).orderBy("seq").collect()
    assert [r.sw_kwh for r in rows] == [0.0, None, None, 0.003]
    totals = energy.station_energy_totals(h).first()
    assert (totals.meter_rows, totals.usable_rows, totals.gated_intervals, totals.outage_intervals) == (4, 2, 1, 0)


def test_uptime_hand_case(spark):
    rows = [
        (0, "SMN/EDU", '{"p_total":2000}'),
        (1, "SMN/HEARTBEAT", '{"uptime":1800}'),
        (2, "SMN/EDU", '{"p_total":2000}'),
        (3, "SMN/HEARTBEAT", '{"uptime":"x"}'),
        (4, "SMN/EDU", '{"p_total":4000}'),
        (700, "SMN/HEARTBEAT", "{}"),
        (701, "SMN/EDU", '{"p_total":4000}'),
        (1400, "SMN/HEARTBEAT", '{"uptime":7200}'),
        (2000, "SMN/EDU", '{"p_total":500}'),
    ]
    out = energy.uptime_energy(history_df(spark, rows), bucket_s=60).orderBy("seq").collect()
    assert [r.kwh for r in out] == [0.0, 1.0, 2.0, 0.0, 1.0]
    assert [r.uptime_s for r in out] == [0, 1800, 1800, 0, 7200]


def _brute_gated(rows, gap_us=5_000_000):
    """Sequential reference: rows sorted by (t, seq); returns seq -> total kWh."""
    out, last, total = {}, None, 0.0
    for seq, t, p in sorted(rows, key=lambda r: (r[1], r[0])):
        if p is None:
            out[seq] = None
            continue
        if last is not None and 0 < t - last[0] < gap_us:
            total += last[1] * (t - last[0])
        last = (t, p)
        out[seq] = total / 3.6e12
    return out


def test_gated_matches_brute_force_on_random_history(spark):
    rnd = random.Random(7)
    rows, t = [], 0
    for seq in range(1, 600):
        t += rnd.choice([0, 300_000, 1_000_000, 2_500_000, 4_999_999, 5_000_000, 60_000_000, 7_200_000_000])
        p = rnd.choice([None, 0, 1500, -700, 36000.5, 120000])
        rows.append((seq, t, p))
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    data = []
    for seq, t_us, p in rows:
        ts = base + dt.timedelta(microseconds=t_us)
        payload = '{"p_total":null}' if p is None else '{"p_total":%s}' % p
        data.append(("S", seq, ts, "SMN/EDU", payload, ts.date()))
    # Shuffle input order: the result must not depend on it.
    rnd.shuffle(data)
    h = spark.createDataFrame(data, "station_id string, seq bigint, created_at timestamp, topic string, payload string, event_date date")
    want = _brute_gated(rows)
    for bucket_s in (1, 600):
        got = {r.seq: r.total_kwh for r in energy.integrate_power(energy.meter_readings(h), bucket_s=bucket_s).collect()}
        for seq, v in want.items():
            assert (got[seq] is None) == (v is None)
            if v is not None:
                assert got[seq] == pytest.approx(v, rel=1e-12, abs=1e-12)


def test_gated_fold_matches_batch_rules():
    # Landing order with a late packet (seq 3) and a redelivered copy (seq 2).
    rows = pd.DataFrame(
        {
            "seq": [1, 2, 3, 4, 2, 5],
            "t_us": [0, 2_000_000, 1_000_000, 4_000_000, 2_000_000, 6_000_000],
            "is_meter": [True] * 6,
            "power_w": [3600.0, 7200.0, 99999.0, float("nan"), 7200.0, 0.0],
        }
    )
    out, st = folds.fold_gated(rows, folds.gated_initial(), 5_000_000)
    assert list(out["seq"]) == [1, 2, 3, 4, 5]
    assert list(out["late"]) == [False, False, True, False, False]
    kwh = [None if pd.isna(x) else x / 3.6e12 for x in out["total_wus"]]
    assert kwh[0] == 0 and kwh[2] is None and kwh[3] is None
    assert kwh[1] == pytest.approx(3600 * 2 / 3600 / 1000)
    assert kwh[4] == pytest.approx(kwh[1] + 7200 * 4 / 3600 / 1000)
    # Splitting into two micro-batches gives the same state.
    a, s1 = folds.fold_gated(rows.iloc[:3], folds.gated_initial(), 5_000_000)
    b, s2 = folds.fold_gated(rows.iloc[3:], s1, 5_000_000)
    assert s2 == st


def test_stream_batch_twin_flags_late(spark):
    from tests.conftest import packets_df
    from swapyard.sources.packets import decode_packets

    p = packets_df(
        spark,
        [(0, "SMN/EDU", b'{"p_total":3600}'), (2, "SMN/EDU", b'{"p_total":7200}'), (1, "SMN/EDU", b'{"p_total":1}'), (6, "SMN/EDU", b'{"p_total":0}')],
    )
    d = decode_packets(p).filter(F.col("accepted"))
    rows = energy.gated_energy_in_landing_order(d).orderBy("seq").collect()
    assert [r.late for r in rows] == [False, False, True, False]
    assert [r.sw_kwh for r in rows] == pytest.approx([0.0, 0.002, None, 0.01])


def test_drift_alerts_skip_rows_without_a_register_reading(spark):
    found = energy.energy_drift_alerts(_midnight_meter(spark), tolerance_kwh=0.015).orderBy("event_date").collect()
    assert [(r.sw_added_kwh, r.hw_added_kwh, r.drift_kwh) for r in found] == [pytest.approx((0.02, 0.05, -0.03)), pytest.approx((0.04, 0.02, 0.02))]
    assert energy.energy_drift_alerts(_midnight_meter(spark), tolerance_kwh=0.025).count() == 1
