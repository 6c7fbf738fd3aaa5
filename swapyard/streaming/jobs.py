"""Streaming queries over a landing folder of packet files.

Each builder takes the landing folder and returns a streaming DataFrame, or
starts a query writing to an exactly-once sink: Parquet file sinks for
append-only outputs (history, quarantine, energy, reports) and snapshot
tables rewritten per micro-batch for last-value views (live state).  Every
query has its own checkpoint folder, so it resumes where it stopped with no
packet lost or stored twice, and per-station state survives restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from swapyard.functions import json as J
from swapyard.functions.numeric import round_half_up
from swapyard.functions.time import MICROS_PER_SECOND, utc_date
from swapyard.functions.topics import (
    DEFAULT_SUBSCRIPTION,
    is_heartbeat,
    is_loose_slot,
    is_meter,
    matches_subscription,
    slot_address,
)
from swapyard.operators import stalls
from swapyard.operators.energy import DEFAULT_MAX_GAP_S, WUS_PER_KWH
from swapyard.sources.packets import accepted_packets, decode_packets, read_packets
from swapyard.streaming import folds
from swapyard.streaming.copies import once
from swapyard.streaming.snapshots import Snapshot

LIVE_REFRESH = "2 seconds"
WATCHDOG_INTERVAL_S = 30


def packet_stream(
    spark: SparkSession, landing: str, topic_filter: str | None = DEFAULT_SUBSCRIPTION, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Decoded packet stream: the packet columns plus ``t_us`` (receipt time
    in epoch microseconds), ``reason``, ``accepted`` and ``payload``."""
    s = read_packets(spark, landing, topic_filter=topic_filter, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return decode_packets(s.withColumn("t_us", F.unix_micros(F.col("received_at"))))


def other_history(accepted: DataFrame) -> DataFrame:
    """History rows of packets that no ingest changes.  They do not take part
    in a per-station fold."""
    return once(accepted.select("station_id", "seq", "received_at", "topic", "payload")).select(
        "station_id", "seq", F.col("received_at").alias("created_at"), "topic", "payload", utc_date(F.col("received_at")).alias("event_date")
    )


def _state_or(state: GroupState, names, initial: dict) -> dict:
    return dict(zip(names, state.get)) if state.exists else initial


def _rows(pdfs: Iterator[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(list(pdfs), ignore_index=True)


# Gated energy ------------------------------------------------------------------

_GATED_IN = ["station_id", "seq", "t_us", "topic", "payload", "is_meter", "power_w", "energy_wh"]
_GATED_OUT = "station_id string, seq long, t_us long, topic string, payload string, is_meter boolean, energy_wh double, late boolean, total_wus double"
_GATED_STATE = "last_seq long, max_meter_t long, has_last boolean, last_t long, last_p double, total_wus double"


def _gated_fn(max_gap_us: int):
    cols = ["station_id", "seq", "t_us", "topic", "payload", "is_meter", "energy_wh", "late", "total_wus"]

    def fn(key, pdfs, state: GroupState):
        st = _state_or(state, folds.GATED_STATE, folds.gated_initial())
        out, st = folds.fold_gated(_rows(pdfs), st, max_gap_us)
        state.update(tuple(st[k] for k in folds.GATED_STATE))
        if len(out):
            yield out[cols]

    return fn


def with_gated_energy(accepted: DataFrame, max_gap_s: float = DEFAULT_MAX_GAP_S) -> DataFrame:
    """Fold accepted packets per station in landing order, adding ``late``,
    ``sw_kwh`` and ``energy_difference`` (NULL on late, unusable and non-meter
    packets).  Copies of a packet come out once."""
    meter = is_meter(F.col("topic"))
    v = J.parse(F.col("payload"), ("p_total", "energy"))
    rows = (
        once(accepted.select("station_id", "seq", "t_us", "topic", "payload")).withColumn("_v", F.when(meter, v))
        .withColumn("is_meter", meter)
        .withColumn("power_w", J.number_or(F.col("_v"), "p_total", 0.0))
        .withColumn("energy_wh", J.number_or(F.col("_v"), "energy", 0.0))
        .select(*_GATED_IN)
    )
    folded = rows.groupBy("station_id").applyInPandasWithState(
        _gated_fn(int(round(max_gap_s * MICROS_PER_SECOND))), _GATED_OUT, _GATED_STATE, "append", GroupStateTimeout.NoTimeout
    )
    total_kwh = F.when(~F.isnan(F.col("total_wus")), F.col("total_wus") / F.lit(WUS_PER_KWH))
    return (
        folded.withColumn("received_at", F.timestamp_micros(F.col("t_us")))
        .withColumn("sw_kwh", round_half_up(total_kwh, 4))
        .withColumn("energy_difference", round_half_up(total_kwh - F.col("energy_wh") / F.lit(1000.0), 4))
    )


def gated_energy_stream(packets: DataFrame, max_gap_s: float = DEFAULT_MAX_GAP_S) -> DataFrame:
    """Per meter packet: ``station_id, seq, received_at, late, sw_kwh,
    energy_difference``."""
    meter = accepted_packets(packets.filter(is_meter(F.col("topic"))))
    out = with_gated_energy(meter, max_gap_s)
    return out.select("station_id", "seq", "received_at", "late", "sw_kwh", "energy_difference")


def logger_history(packets: DataFrame, max_gap_s: float = DEFAULT_MAX_GAP_S) -> DataFrame:
    """History rows of accepted packets; meter payloads carry the gated
    ``sw_calculated_energy`` and ``energy_difference`` (absent where NULL)."""
    meter = is_meter(F.col("topic"))
    out = with_gated_energy(accepted_packets(packets.filter(meter)), max_gap_s)
    rewritten = J.set_keys(
        F.col("payload"), {"sw_calculated_energy": F.col("sw_kwh"), "energy_difference": F.col("energy_difference")}
    )
    return out.select(
        "station_id",
        "seq",
        F.col("received_at").alias("created_at"),
        "topic",
        F.when(F.col("is_meter"), rewritten).otherwise(F.col("payload")).alias("payload"),
        utc_date(F.col("received_at")).alias("event_date"),
    ).unionByName(other_history(accepted_packets(packets.filter(~meter))))


# Rejected packets ----------------------------------------------------------------


def quarantine_stream(packets: DataFrame) -> DataFrame:
    """Rejected packets, each once, with reason and raw bytes."""
    rejected = packets.filter(~F.col("accepted")).select("station_id", "seq", "received_at", "topic", "reason", "value")
    return once(rejected).select(
        "station_id", "seq", "received_at", "topic", "reason", "value", utc_date(F.col("received_at")).alias("event_date")
    )


# Uptime energy -------------------------------------------------------------------

_UPTIME_OUT = "station_id string, seq long, t_us long, topic string, payload string, is_meter boolean, power_w double, uptime_s long"


def _uptime_fn(key, pdfs, state: GroupState):
    st = _state_or(state, folds.UPTIME_STATE, folds.uptime_initial())
    out, st = folds.fold_uptime(_rows(pdfs), st)
    state.update(tuple(st[k] for k in folds.UPTIME_STATE))
    if len(out):
        yield out[["station_id", "seq", "t_us", "topic", "payload", "is_meter", "power_w", "uptime_s"]]


def with_uptime_energy(accepted: DataFrame) -> DataFrame:
    """Fold accepted meter and heartbeat packets per station in landing
    order, adding ``uptime_s`` and ``kwh`` (meter packets)."""
    topic = F.col("topic")
    meter = is_meter(topic)
    v = J.parse(F.col("payload"), ("p_total", "uptime"))
    rows = (
        once(accepted.select("station_id", "seq", "t_us", "topic", "payload")).withColumn("_v", v)
        .withColumn("is_meter", meter)
        .withColumn("power_w", F.when(meter, J.number_or(F.col("_v"), "p_total", 0.0)))
        .withColumn(
            "set_uptime",
            F.when(
                is_heartbeat(topic),
                F.when(J.is_missing(F.col("_v"), "uptime"), F.lit(0).cast("bigint")).otherwise(J.whole_number(F.col("_v"), "uptime")),
            ),
        )
        .select("station_id", "seq", "t_us", "topic", "payload", "is_meter", "power_w", "set_uptime")
    )
    folded = rows.groupBy("station_id").applyInPandasWithState(
        _uptime_fn, _UPTIME_OUT, "last_seq long, uptime long", "append", GroupStateTimeout.NoTimeout
    )
    power = F.when(~F.isnan(F.col("power_w")), F.col("power_w"))
    kwh = power / F.lit(1000.0) * (F.col("uptime_s").cast("double") / F.lit(3600.0))
    return folded.withColumn("received_at", F.timestamp_micros(F.col("t_us"))).withColumn("kwh", round_half_up(kwh, 4))


def uptime_energy_stream(packets: DataFrame) -> DataFrame:
    """Per meter packet: ``station_id, seq, received_at, uptime_s, kwh``."""
    topic = F.col("topic")
    out = with_uptime_energy(accepted_packets(packets.filter(is_meter(topic) | is_heartbeat(topic))))
    return out.filter(F.col("is_meter")).select("station_id", "seq", "received_at", "uptime_s", "kwh")


def combined_history(packets: DataFrame) -> DataFrame:
    """History rows of the second dashboard's ingest: meter payloads carry
    ``sw_calculated_energy`` = kW x uptime hours; other rows unchanged."""
    folded = is_meter(F.col("topic")) | is_heartbeat(F.col("topic"))
    enriched = with_uptime_energy(accepted_packets(packets.filter(folded)))
    rewritten = J.set_keys(F.col("payload"), {"sw_calculated_energy": F.col("kwh")})
    return enriched.select(
        "station_id",
        "seq",
        F.col("received_at").alias("created_at"),
        "topic",
        F.when(F.col("is_meter"), rewritten).otherwise(F.col("payload")).alias("payload"),
        utc_date(F.col("received_at")).alias("event_date"),
    ).unionByName(other_history(accepted_packets(packets.filter(~folded))))


# Live state ----------------------------------------------------------------------


def live_state(packets: DataFrame) -> DataFrame:
    """Last write wins in landing order per station and entity: the meter,
    the heartbeat, and each parsed slot address."""
    topic = F.col("topic")
    rack, slot = slot_address(topic)
    placed = packets.withColumn("_rack", rack).withColumn("_slot", slot)
    entity = (
        F.when(is_meter(topic), F.lit("meter"))
        .when(is_heartbeat(topic), F.lit("heartbeat"))
        .when(is_loose_slot(topic) & F.col("_rack").isNotNull() & F.col("_slot").isNotNull(), F.lit("slot"))
    )
    rows = accepted_packets(placed.withColumn("entity", entity).filter(F.col("entity").isNotNull()))
    is_slot = F.col("entity") == "slot"
    rows = rows.withColumn("dcu_id", F.when(is_slot, F.col("_rack"))).withColumn("slot_id", F.when(is_slot, F.col("_slot")))
    agg = rows.groupBy("station_id", "entity", "dcu_id", "slot_id").agg(
        F.max_by(F.struct("seq", "received_at", "topic", "payload"), F.col("seq")).alias("_w")
    )
    return agg.select("station_id", "entity", "dcu_id", "slot_id", "_w.seq", "_w.received_at", "_w.topic", "_w.payload")


def start_live_state(packets: DataFrame, snapshot: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a snapshot table of the live state, written anew after every
    micro-batch (every 2 seconds by default)."""
    table = Snapshot(packets.sparkSession, snapshot)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    return (
        live_state(packets)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or {"processingTime": LIVE_REFRESH}))
        .start()
    )


# Ingest counters -------------------------------------------------------------------


def _counters_fn(key, pdfs, state: GroupState):
    st = _state_or(state, folds.COUNTER_STATE, folds.counters_initial())
    st = folds.fold_counters(_rows(pdfs), st)
    state.update(tuple(st[k] for k in folds.COUNTER_STATE))
    yield pd.DataFrame(
        [[key[0], st["last_seq"], st["received"], st["accepted"], st["rejected"], st["last_t"]]],
        columns=["station_id", "last_seq", "received", "accepted", "rejected", "last_t"],
    )


def ingest_counters(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Cumulative per-station counters, one row each time a station's
    counters change; the row with the most packets received is
    current.  All topics count as received."""
    s = packet_stream(spark, landing, topic_filter=None, max_files_per_trigger=max_files_per_trigger)
    inside = matches_subscription(F.col("topic"), DEFAULT_SUBSCRIPTION).alias("inside")
    rows = once(s.select("station_id", "seq", "t_us", inside, "accepted"))
    return rows.groupBy("station_id").applyInPandasWithState(
        _counters_fn,
        "station_id string, last_seq long, received long, accepted long, rejected long, last_t long",
        "last_seq long, received long, accepted long, rejected long, last_t long",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def current_counters(changes: DataFrame) -> DataFrame:
    """The current counters from the change rows written by the stream."""
    newest = changes.groupBy("station_id").agg(F.max(F.struct("received", "accepted", "rejected", "last_t")).alias("c"))
    return newest.select(
        "station_id", "c.received", "c.accepted", "c.rejected", F.timestamp_micros(F.col("c.last_t")).alias("last_received_at")
    )


# Stalls ------------------------------------------------------------------------------


def start_stall_alerts(packets: DataFrame, runs: str, alerts: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep a snapshot table of all stalls of all stations.  Any station's
    packet moves the time on, so a silent station is warned about while it is
    silent, and a late packet corrects what was reported."""
    known, reported = Snapshot(packets.sparkSession, runs), Snapshot(packets.sparkSession, alerts)

    def update(batch: DataFrame, batch_id: int) -> None:
        before = known.current()
        # After a crash the last micro-batch comes again; its packets may have been counted.
        if before is None or before[0] < batch_id:
            new = stalls.activity_runs(batch)
            known.write(stalls.merged_runs(new if before is None else new.unionByName(known.read())), batch_id)
        reported.write(stalls.stall_alerts(known.read()), batch_id)

    return once(stalls.signs_of_life(packets)).writeStream.option("checkpointLocation", checkpoint).foreachBatch(update).trigger(**trigger).start()


# Watchdog ----------------------------------------------------------------------------


def _watchdog_fn(interval_ms: int | None):
    def fn(key, pdfs, state: GroupState):
        st = _state_or(state, folds.WATCH_STATE, folds.watchdog_initial())
        rows = pd.DataFrame(columns=["t_us"]) if state.hasTimedOut else _rows(pdfs)
        now_us = state.getCurrentProcessingTimeMs() * 1000
        report, st = folds.fold_watchdog(rows, st, now_us)
        state.update(tuple(st[k] for k in folds.WATCH_STATE))
        if interval_ms is not None:
            state.setTimeoutDuration(interval_ms)
        yield pd.DataFrame(
            [[key[0], report["now_us"], report["packets"], report["last_t"], report["stalled"]]],
            columns=["station_id", "now_us", "packets", "last_t", "stalled"],
        )

    return fn


def watchdog(
    spark: SparkSession,
    landing: str,
    interval_s: int = WATCHDOG_INTERVAL_S,
    max_files_per_trigger: int | None = None,
    timeouts: bool = True,
) -> DataFrame:
    """Reports per station when packets arrive and, through processing-time
    timeouts, every ``interval_s`` seconds while a station stays silent: the
    cumulative packet count (copies included, malformed packets count as
    activity), the newest receipt time, its age at the report and whether the
    count stalled since the previous report.

    A run that only catches up on landed files (``availableNow``) cannot see
    silence and would never finish with timeouts pending, so it runs with
    ``timeouts=False``."""
    s = read_packets(spark, landing, topic_filter=None, streaming=True, max_files_per_trigger=max_files_per_trigger)
    rows = s.select("station_id", F.unix_micros(F.col("received_at")).alias("t_us"))
    out = rows.groupBy("station_id").applyInPandasWithState(
        _watchdog_fn(interval_s * 1000 if timeouts else None),
        "station_id string, now_us long, packets long, last_t long, stalled boolean",
        "packets long, last_t long, reported long",
        "append",
        GroupStateTimeout.ProcessingTimeTimeout if timeouts else GroupStateTimeout.NoTimeout,
    )
    return out.select(
        "station_id",
        F.timestamp_micros(F.col("now_us")).alias("reported_at"),
        "packets",
        F.timestamp_micros(F.col("last_t")).alias("last_received_at"),
        ((F.col("now_us") - F.col("last_t")) / F.lit(float(MICROS_PER_SECOND))).alias("age_s"),
        "stalled",
    )


def start_to_parquet(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, partition_by=None) -> StreamingQuery:
    """Start an append query into an exactly-once Parquet file sink."""
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    return w.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


__all__ = [
    "packet_stream",
    "gated_energy_stream",
    "logger_history",
    "quarantine_stream",
    "uptime_energy_stream",
    "combined_history",
    "live_state",
    "start_live_state",
    "ingest_counters",
    "current_counters",
    "start_stall_alerts",
    "watchdog",
    "start_to_parquet",
]
