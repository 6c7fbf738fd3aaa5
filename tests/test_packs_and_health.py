"""Pack ids and summaries, ingest health and the watchdog."""

import datetime as dt

import pytest

from swapyard.operators import health, packs
from tests.conftest import T0, history_df, packets_df

SA_DDL = (
    "station_id string, seq bigint, created_at timestamp, dcu_id int, slot_id int, bms_id string, soc double, "
    "soh double, bms_v double, bms_i double, instantaneous_slot_efficiency double"
)


def _analytics(spark, rows):
    data = [("S", i + 1, T0 + dt.timedelta(hours=1, seconds=i), 1, 1, b, soc, soh, 48.0, 1.0, eff) for i, (b, soc, soh, eff) in enumerate(rows)]
    return spark.createDataFrame(data, SA_DDL)


PACK_READINGS = [("B", 40.0, 99.0, 90.0), ("A", 10.0, 97.0, None), ("B", 80.0, 98.0, float("nan")), ("B", 70.0, None, 94.0), ("Unknown", 1.0, 1.0, 1.0), ("", 1.0, 1.0, 1.0), (None, 1.0, 1.0, 1.0)]


def test_valid_ids_and_summary(spark):
    sa = _analytics(spark, PACK_READINGS)
    assert [r.bms_id for r in packs.valid_pack_ids(sa).orderBy("rank").collect()] == ["B", "A"]
    got = {r.bms_id: (r.max_soc, r.last_soh, r.mean_efficiency) for r in packs.pack_summary(sa).collect()}
    assert got == {"B": (80.0, None, 92.0), "A": (10.0, 97.0, None)}
    # Copies of a row count once.
    assert packs.pack_summary(sa.unionByName(sa)).filter("bms_id = 'B'").first().readings == 3


def test_distinct_battery_ids_keep_placeholders(spark):
    h = history_df(spark, [(i, "SMN/DCU/1/SLOT/1", '{"bms_id":%s}' % b) for i, b in enumerate(['"B"', '"A"', '"Unknown"', '""', "null", '"B"'])])
    assert sorted(r.bms_id for r in packs.distinct_battery_ids(h).collect()) == ["", "A", "B", "Unknown"]


def test_pack_slot_stays(spark):
    rows = [
        (0, "SMN/DCU/1/SLOT/1", '{"bms_id":"P","soc":10}'),
        (10, "SMN/DCU/1/SLOT/1", '{"bms_id":"P","soc":20}'),
        (20, "SMN/DCU/1/SLOT/2", '{"bms_id":"P","soc":30}'),
        (30, "SMN/DCU/1/SLOT/1", '{"bms_id":"P","soc":"x"}'),
    ]
    for bucket_s in (1, 600):
        got = sorted((r.slot_id, r.readings, r.soc_first, r.soc_last) for r in packs.pack_slot_stays(history_df(spark, rows), bucket_s=bucket_s).collect())
        assert got == [(1, 1, None, None), (1, 2, 10.0, 20.0), (2, 1, 30.0, 30.0)]


def test_approx_distinct_exact_when_small(spark):
    rows = [(f"P{i % 57}", 1.0, 1.0, 1.0) for i in range(300)] + [("Unknown", 1.0, 1.0, 1.0)]
    got = packs.approx_distinct_packs_daily(_analytics(spark, rows)).first().packs
    assert got == 57


def test_watchdog_hand_case(spark):
    p = packets_df(spark, [(1, "SMN/EDU", b"{}"), (10, "SMN/EDU", b"{}"), (65, "SMN/EDU", b"{"), (100, "SMN/EDU", b"{}")])
    start, end = T0, T0 + dt.timedelta(seconds=120)
    rows = health.logger_watchdog(p, start, end).orderBy("tick").collect()
    assert [r.packets for r in rows] == [2, 2, 3, 4]
    assert [r.age_s for r in rows] == pytest.approx([20, 50, 25, 20])
    assert [r.stalled for r in rows] == [False, True, False, False]


def test_logger_health_hand_case(spark):
    p = packets_df(spark, [(1, "SMN/EDU", b"{}"), (10, "SMN/EDU", b"{}"), (65, "SMN/EDU", b"{"), (100, "SMN/EDU", b"{}")])
    h = history_df(spark, [(1, "SMN/EDU", "{}"), (10, "SMN/EDU", "{}"), (101, "SMN/EDU", "{}")])
    # History seqs follow list order: 1, 2, 3; packet 4 is stored as seq 3 only
    # by coincidence of numbering, so the stored count is 3.
    r = health.logger_health(p, h, T0 + dt.timedelta(seconds=120)).first()
    assert (r.received, r.stored, r.backlog, r.age_s) == (4, 3, 0, 20.0)


def test_approx_distinct_is_zero_without_valid_ids(spark):
    # Made-up readings whose ids are all placeholders.
    rows = [("Unknown", 1.0, 1.0, 1.0), ("", 1.0, 1.0, 1.0), (None, 1.0, 1.0, 1.0)]
    assert packs.approx_distinct_packs_daily(_analytics(spark, rows)).first().packs == 0


def test_rank_over_ranges_equals_a_plain_sort(spark):
    """One key with most rows, over several ranges; another key begins inside one."""
    from swapyard.operators.ordering import with_rank

    rows = [("busy", (i * 7919) % 5000) for i in range(5000)] + [("quiet", i) for i in (3, 1, 2)] + [(f"k{i}", 0) for i in range(50)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = with_rank(spark.createDataFrame(rows, "key string, at long"), ["key"], ["at"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(ranked) == len(rows)
    for row in ranked:
        assert row["rank"] == {"busy": row["at"] + 1, "quiet": row["at"]}.get(row["key"], 1)
    assert with_rank(spark.createDataFrame([], "key string, at long"), ["key"], ["at"]).count() == 0
