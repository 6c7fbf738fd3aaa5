"""Stalls of the feed, in a batch and as a stream, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from swapyard.operators.stalls import activity_runs, merged_runs, signs_of_life, stall_alerts
from swapyard.sources import schemas
from swapyard.streaming import services
from swapyard.streaming.copies import RANGE_BITS, first_copies
from swapyard.streaming.snapshots import Snapshot

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, tzinfo=UTC)
ONCE = {"availableNow": True}


def plain(packets):
    """Stalls found by walking every interval of every station."""
    packets = {(p[0], p[1]): p for p in packets}.values()
    newest, found = max(p[2] for p in packets), set()
    for station in {p[0] for p in packets}:
        own = sorted((p[2], p[1], p[3], p[4]) for p in packets if p[0] == station)
        active = {int(p[0].timestamp()) // 30 for p in own}
        for interval in active:
            warned = dt.datetime.fromtimestamp((interval + 2) * 30, UTC)
            if interval + 1 in active or warned > newest:
                continue
            before, uptime = [p for p in own if p[0] < warned], 0
            for _, _, topic, value in before:
                try:
                    beat = json.loads(value)
                except ValueError:
                    continue
                if topic == "SMN/HEARTBEAT" and isinstance(beat.get("uptime", 0), (int, float)):
                    uptime = int(beat.get("uptime", 0))
            after = [p[0] for p in own if p[0] >= warned]
            found.add((station, warned, before[-1][0], after[0] if after else None, len(before), f"{uptime // 3600} hr {uptime % 3600 // 60:02d} min"))
    return found


def made_up(count, seed):
    """Packets in bursts with silences of seconds to minutes between them."""
    some, now, rows = random.Random(seed), {}, []
    for seq in range(count):
        station = some.choice(["A", "A", "B", "C"])
        now[station] = now.get(station, some.uniform(0, 90)) + some.choice([0, 1, 3.5, 5, 29, 30, 75, 400])
        topic, value = some.choice(
            [("SMN/EDU", b"{}"), ("x", b"{"), ("SMN/HEARTBEAT", b"{}"), ("SMN/HEARTBEAT", b'{"uptime": null}'), ("SMN/HEARTBEAT", b"{'uptime': 5}")]
            + [("SMN/HEARTBEAT", b'{"uptime": %d}' % some.randrange(200_000))] * 2
        )
        rows.append((station, seq, START + dt.timedelta(seconds=now[station]), topic, bytearray(value)))
    return rows


def found(alerts):
    utc = lambda t: t and t.astimezone(UTC)
    rows = alerts.collect()
    out = {(r.station_id, utc(r.warned_at), utc(r.last_packet_at), utc(r.resumed_at), r.packets, r.runtime) for r in rows}
    assert len(out) == len(rows)
    return out


def test_stalls_of_a_batch(spark):
    rows = made_up(300, 1)
    signs = signs_of_life(spark.createDataFrame(rows, schemas.PACKETS))
    expected = plain(rows)
    assert found(stall_alerts(merged_runs(activity_runs(signs)))) == expected and len(expected) > 50


def test_late_packets_change_stalls_that_were_reported(spark, tmp_path):
    """Packets land in four lots, in part late and in part twice; after each
    the table is what a plain version finds in all that has landed."""
    rows, some = made_up(240, 2), random.Random(3)
    late = set(some.sample(range(240), 60))
    lots = [[r for r in rows[i * 60 : i * 60 + 60] if r[1] not in late] for i in range(4)]
    for seq in late:
        lots[some.randrange(seq // 60, 4)].append(rows[seq])
    lots[3] += some.sample(lots[0], 20) + lots[3][:5]
    folders, landed = services.Folders(str(tmp_path / "out")), []
    for i, lot in enumerate(lots):
        landed += lot
        spark.createDataFrame(lot, schemas.PACKETS).coalesce(1).write.parquet(str(tmp_path / "landing" / f"c{i}"))
        services.wait_all(services.packet_stall_alerts(spark, str(tmp_path / "landing" / "c*"), folders, ONCE))
        alerts = found(Snapshot(spark, folders.out("stall_alerts")).read())
        assert alerts == plain(landed)
        if i == 0:
            # B has not sent since; the others' packets have moved the time on.
            assert any(alert[3] is None for alert in alerts)


def test_seen_numbers():
    seen = np.zeros(1 << RANGE_BITS, bool)
    assert first_copies(np.array([5, 7, 5, (1 << 40) + 9]), seen).tolist() == [True, True, False, True]
    assert first_copies(np.array([9, 8, 7]), seen).tolist() == [False, True, False]


def test_a_reader_sees_whole_versions(spark, tmp_path):
    """A version that was not finished, or never named, is not read."""
    table = Snapshot(spark, str(tmp_path / "t"))
    assert table.read() is None
    table.write(spark.range(3), 0)
    reader = table.read()
    with pytest.raises(Exception, match="made to fail"):
        table.write(spark.range(9).select(F.raise_error(F.lit("made to fail")).alias("id")), 1)
    assert table.current()[0] == 0 and table.read().count() == 3
    for version in range(1, 15):
        table.write(spark.range(version), version)
        assert Snapshot(spark, table.root).read().count() == version
        if version == 5:
            assert reader.count() == 3
