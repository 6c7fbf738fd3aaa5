"""Merging into the archive, in lots of any order, against one full run."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from swapyard.plans.archive import Archive
from swapyard.plans.ingest import history_rows, with_gated_energy_keys
from swapyard.sources.packets import decode_packets, read_packets
from swapyard.sources.tables import read_table
from tests.conftest import data_dir, packets_df


def content(rows):
    return {(r.station_id, r.seq): (r.created_at, r.topic, r.event_date, json.loads(r.payload)) for r in rows.collect()}


@pytest.fixture(scope="module")
def tables(spark):
    folder = data_dir("sf0.001")
    return read_table(spark, folder, "telemetry_history"), read_packets(spark, os.path.join(folder, "packets.parquet"))


def test_lots_in_any_order_give_one_archive(spark, tables, tmp_path):
    history, packets = tables
    whole = history.unionByName(history_rows(decode_packets(packets).where("accepted")))
    expected = content(with_gated_energy_keys(whole))
    lots = Archive(spark, str(tmp_path / "lots"))
    part = F.pmod(F.xxhash64("seq"), F.lit(3))
    lots.merge_packets(packets.where(part == 2))
    lots.merge(history)
    lots.merge_packets(packets.where(part != 1))
    lots.merge_packets(packets)
    got = content(lots.read())
    assert got.keys() == expected.keys()
    for key, (created_at, topic, day, payload) in expected.items():
        assert got[key][:3] == (created_at, topic, day)
        assert got[key][3] == pytest.approx(payload, abs=1.01e-4) if topic == "SMN/EDU" else got[key][3] == payload
    assert lots.quarantine().count() == decode_packets(packets).where("not accepted").count()


def test_only_changed_days_are_written(spark, tmp_path):
    """Three days; a late packet within the second changes the energy of the
    second and third, one that adds none only its own day."""
    day, meter = 86_400, lambda w: b'{"p_total": %d, "energy": 1000}' % w
    rows = [(d * day + s, "SMN/EDU", meter(3600)) for d in (0, 1, 2) for s in (100, 104)] + [(100, "SMN/DCU/1/SLOT/1", b'{"bms_id": "A"}')]
    archive = Archive(spark, str(tmp_path / "a"))
    archive.merge_packets(packets_df(spark, rows))
    first, reader = archive.day_folders(), archive.read()
    assert len(first) == 3
    archive.merge_packets(packets_df(spark, rows))
    assert archive.day_folders() == first

    late = packets_df(spark, [(day + 107, "SMN/EDU", meter(0))]).withColumn("seq", F.lit(100).cast("long"))
    archive.merge_packets(late)
    second = archive.day_folders()
    assert [a == b for a, b in zip(first.values(), second.values())] == [True, False, False]
    assert reader.count() == 7 and archive.read().count() == 8
    energy = [json.loads(r.payload)["sw_calculated_energy"] for r in archive.read().where("topic = 'SMN/EDU'").orderBy("created_at").collect()]
    assert energy == [0, 0.004, 0.004, 0.008, 0.011, 0.011, 0.015]

    archive.merge_packets(packets_df(spark, [(day + 5000, "SMN/EDU", meter(0)), (day, "SMN/EDU", b"{")]).withColumn("seq", F.col("seq") + 200))
    third = archive.day_folders()
    assert [a == b for a, b in zip(second.values(), third.values())] == [True, False, True]
    assert archive.read(list(third)[:1]).count() == 3


def test_landed_packets_are_checked_once(spark, tmp_path, monkeypatch):
    merged = []
    monkeypatch.setattr(Archive, "merge", lambda self, rows: merged.append(rows))
    root = str(tmp_path / "once")
    Archive(spark, root).merge_packets(packets_df(spark, [(0, "SMN/EDU", b'{"p_total":1}'), (1, "SMN/EDU", b"x")]))
    assert merged[0].count() == 1
    # The history rows come from the packets that were stored with their outcome.
    assert merged[0].inputFiles() and all(root in file for file in merged[0].inputFiles())
