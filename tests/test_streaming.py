"""Streams equal their batch twins, across micro-batches and a restart."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from swapyard.operators import energy
from swapyard.sources import schemas
from swapyard.sources.packets import decode_packets, read_packets
from swapyard.streaming import jobs, services
from swapyard.streaming.snapshots import Snapshot
from tests.conftest import data_dir

ONCE = {"availableNow": True}


def _land(spark, src, landing, chunks):
    """Write ``src`` (ordered by seq, duplicates kept) as files under
    ``landing``, one folder per chunk, in landing order."""
    for i, part in enumerate(chunks):
        src.filter(part).orderBy("seq").coalesce(1).write.parquet(os.path.join(landing, f"c{i:04d}"))


@pytest.fixture(scope="module")
def landed(spark):
    """Packets of sf0.001 split into four landing files by seq quartile;
    only the first two have landed at first."""
    src = spark.read.schema(schemas.PACKETS).parquet(os.path.join(data_dir("sf0.001"), "packets.parquet"))
    q = src.approxQuantile("seq", [0.25, 0.5, 0.75], 0.0)
    bounds = [float("-inf")] + q + [float("inf")]
    conds = [(F.col("seq") > lo) & (F.col("seq") <= hi) for lo, hi in zip(bounds, bounds[1:])]
    root = tempfile.mkdtemp(prefix="swapyard-landing-")
    landing = os.path.join(root, "landing")
    _land(spark, src, landing, conds[:2])
    return src, landing, conds, root


def _restart_run(spark, landed, starter, name):
    src, landing, conds, root = landed
    folders = services.Folders(os.path.join(root, name))
    pattern = os.path.join(landing, "c*")
    services.wait_all(starter(spark, pattern, folders, ONCE, max_files_per_trigger=1))
    return folders


def _land_rest(spark, landed):
    src, landing, conds, root = landed
    if not os.path.exists(os.path.join(landing, "c0002")):
        for i in (2, 3):
            src.filter(conds[i]).orderBy("seq").coalesce(1).write.parquet(os.path.join(landing, f"c{i:04d}"))


def _batch_packets(spark):
    return read_packets(spark, os.path.join(data_dir("sf0.001"), "packets.parquet"))


def test_gated_energy_stream_equals_batch_across_restart(spark, landed):
    _restart_run(spark, landed, services.gated_energy_stream, "gated")
    _land_rest(spark, landed)
    folders = _restart_run(spark, landed, services.gated_energy_stream, "gated")
    got = {r.seq: (r.late, r.sw_kwh, r.energy_difference) for r in spark.read.parquet(folders.out("gated_energy")).collect()}
    meter = decode_packets(_batch_packets(spark)).filter(F.col("accepted") & (F.col("topic") == "SMN/EDU"))
    want = {r.seq: (r.late, r.sw_kwh, r.energy_difference) for r in energy.gated_energy_in_landing_order(meter).collect()}
    assert set(got) == set(want)
    for seq, (late, kwh, diff) in want.items():
        g = got[seq]
        assert g[0] == late
        assert (g[1] is None) == (kwh is None) and (kwh is None or abs(g[1] - kwh) <= 1.01e-4)
        assert (g[2] is None) == (diff is None) and (diff is None or abs(g[2] - diff) <= 1.01e-4)


def test_uptime_stream_equals_batch(spark, landed):
    _land_rest(spark, landed)
    folders = _restart_run(spark, landed, services.uptime_energy_stream, "uptime")
    got = {r.seq: (r.uptime_s, r.kwh) for r in spark.read.parquet(folders.out("uptime_energy")).collect()}
    accepted = decode_packets(_batch_packets(spark)).filter("accepted")
    h = accepted.select("station_id", "seq", F.col("received_at").alias("created_at"), "topic", "payload")
    want = {r.seq: (r.uptime_s, r.kwh) for r in energy.uptime_energy(h, landing_order=True).collect()}
    assert got == want


def test_logger_ingest_history_and_quarantine(spark, landed):
    _land_rest(spark, landed)
    folders = _restart_run(spark, landed, services.logger_ingest, "logger")
    hist = spark.read.parquet(folders.out("history"))
    decoded = decode_packets(_batch_packets(spark))
    assert hist.count() == decoded.filter("accepted").count()
    assert hist.select("station_id", "seq").distinct().count() == hist.count()
    assert spark.read.parquet(folders.out("quarantine")).count() == decoded.filter("not accepted").count()
    meter = decoded.filter(F.col("accepted") & (F.col("topic") == "SMN/EDU"))
    want = {r.seq: r.sw_kwh for r in energy.gated_energy_in_landing_order(meter).collect()}
    for r in hist.filter("topic = 'SMN/EDU'").collect():
        stored = json.loads(r.payload).get("sw_calculated_energy")
        assert (stored is None) == (want[r.seq] is None)
        if stored is not None:
            assert abs(stored - want[r.seq]) <= 1.01e-4


def test_live_state_stream_equals_batch(spark, landed):
    _land_rest(spark, landed)
    folders = _restart_run(spark, landed, services.live_state_stream, "live")
    got = sorted(tuple(r) for r in Snapshot(spark, folders.out("live_state")).read().select("station_id", "entity", "dcu_id", "slot_id", "seq").collect())
    batch = jobs.live_state(decode_packets(_batch_packets(spark)))
    want = sorted(tuple(r) for r in batch.select("station_id", "entity", "dcu_id", "slot_id", "seq").collect())
    assert got == want


def test_ingest_counters_equal_batch(spark, landed):
    from swapyard.operators.health import ingest_health

    _land_rest(spark, landed)
    folders = _restart_run(spark, landed, services.ingest_health_stream, "counters")
    got = {r.station_id: (r.received, r.accepted, r.rejected) for r in jobs.current_counters(spark.read.parquet(folders.out("ingest_counters"))).collect()}
    raw = spark.read.schema(schemas.PACKETS).parquet(os.path.join(data_dir("sf0.001"), "packets.parquet"))
    empty_history = spark.createDataFrame([], schemas.HISTORY)
    want = {r.station_id: (r.received, r.accepted, r.rejected) for r in ingest_health(raw, empty_history).collect()}
    assert got == want


def test_combined_ingest_uptime_energy_on_meter_payloads(spark, landed):
    _land_rest(spark, landed)
    folders = _restart_run(spark, landed, services.combined_ingest, "combined")
    hist = spark.read.parquet(folders.out("history"))
    decoded = decode_packets(_batch_packets(spark))
    assert hist.count() == decoded.filter("accepted").count()
    accepted = decoded.filter("accepted").select("station_id", "seq", F.col("received_at").alias("created_at"), "topic", "payload")
    want = {r.seq: r.kwh for r in energy.uptime_energy(accepted, landing_order=True).collect()}
    for r in hist.filter("topic = 'SMN/EDU'").collect():
        doc = json.loads(r.payload)
        assert "energy_difference" not in doc or doc["energy_difference"] is not None
        stored = doc.get("sw_calculated_energy")
        assert (stored is None) == (want[r.seq] is None)
        if stored is not None:
            assert abs(stored - want[r.seq]) < 1e-9
    assert Snapshot(spark, folders.out("live_state")).read().count() > 0


def test_replay_matches_gated_energy_of_its_own_history(spark):
    from swapyard.plans import ingest

    history, quarantine = ingest.replay_ingest_batch(_batch_packets(spark))
    decoded = decode_packets(_batch_packets(spark))
    assert history.count() == decoded.filter("accepted").count()
    assert quarantine.count() == decoded.filter("not accepted").count()
    plain = ingest.history_rows(decoded.filter("accepted"))
    want = {r.seq: r.sw_kwh for r in energy.gated_energy(plain).collect()}
    for r in history.filter("topic = 'SMN/EDU'").collect():
        stored = json.loads(r.payload).get("sw_calculated_energy")
        assert (stored is None) == (want[r.seq] is None)
        if stored is not None:
            assert abs(stored - want[r.seq]) < 1e-9


def test_packets_that_land_out_of_order_are_all_stored_once(spark, tmp_path):
    """Later files hold lower ``seq`` numbers and a copy; the service is
    stopped between the files."""
    t0 = 1_700_000_000_000_000
    made = lambda seqs: [("S", i, "SMN/EDU" if i % 2 else "SMN/DCU/1/SLOT/1", bytearray(b'{"p_total": 10}' if i != 4 else b"{")) for i in seqs]
    folders = services.Folders(str(tmp_path / "out"))
    for name, seqs in (("c0", [1, 2, 5, 6]), ("c1", [3, 4, 1]), ("c2", [4, 7, 6])):
        rows = spark.createDataFrame(made(seqs), "station_id string, seq long, topic string, value binary")
        rows = rows.withColumn("received_at", F.timestamp_micros(F.lit(t0) + F.col("seq") * 1_000_000)).select(*schemas.PACKETS.names)
        rows.coalesce(1).write.parquet(str(tmp_path / "landing" / name))
        services.wait_all(services.logger_ingest(spark, str(tmp_path / "landing" / "c*"), folders, ONCE))
    history = spark.read.parquet(folders.out("history")).orderBy("seq").collect()
    assert [r.seq for r in history] == [1, 2, 3, 5, 6, 7]
    assert ["sw_calculated_energy" in json.loads(r.payload) for r in history] == [True, False, False, True, False, True]
    assert [r.seq for r in spark.read.parquet(folders.out("quarantine")).collect()] == [4]


def test_micro_batches_are_bounded_by_bytes(spark, tmp_path):
    """Eight files of about one size, read in pairs."""
    landing = str(tmp_path / "landing")
    packets = read_packets(spark, os.path.join(data_dir("sf0.001"), "packets.parquet"), topic_filter=None).limit(800).cache()
    for i in range(8):
        packets.coalesce(1).write.parquet(f"{landing}/c{i}")
    size = max(f.stat().st_size for f in (tmp_path / "landing").glob("c*/*.parquet"))
    stream = read_packets(spark, f"{landing}/c*", topic_filter=None, streaming=True, max_bytes_per_trigger=2 * size + size // 2)
    batches = []
    query = stream.writeStream.foreachBatch(lambda batch, _: batches.append(batch.count())).trigger(**ONCE)
    query.option("checkpointLocation", str(tmp_path / "checkpoint")).start().awaitTermination()
    assert batches == [2 * packets.count()] * 4
