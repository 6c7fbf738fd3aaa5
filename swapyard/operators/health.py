"""Ingest health, watchdog ticks and stalled feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapyard.functions.numeric import round_half_up
from swapyard.functions.time import MICROS_PER_SECOND, seconds_between, to_utc_timestamp_literal
from swapyard.operators.delivery import classified_packets
from swapyard.operators.energy import integrate_power, meter_readings


def ingest_health(packets: DataFrame, history: DataFrame) -> DataFrame:
    """Per station: packets received (copies once), accepted and rejected
    under the subscription, history rows stored and the newest packet time."""
    p = classified_packets(packets)
    inside = F.col("kind") != "outside"
    recv = p.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(inside & F.col("reason").isNull()).alias("accepted"),
        F.count_if(inside & F.col("reason").isNotNull()).alias("rejected"),
        F.max("received_at").alias("last_received_at"),
    )
    stored = history.groupBy("station_id").agg(F.count(F.lit(1)).alias("stored"))
    out = recv.join(stored, "station_id", "full_outer")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "station_id",
        F.coalesce("received", zero).alias("received"),
        F.coalesce("accepted", zero).alias("accepted"),
        F.coalesce("rejected", zero).alias("rejected"),
        F.coalesce("stored", zero).alias("stored"),
        "last_received_at",
    )


def logger_health(packets: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """The logger's health figures per station as of a time: received,
    stored from those packets, backlog, age of the last packet (0.1 s) and
    the gated software energy so far (3 places)."""
    t = to_utc_timestamp_literal(as_of)
    p = classified_packets(packets.filter(F.col("received_at") <= t))
    inside = F.col("kind") != "outside"
    recv = p.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(inside & F.col("reason").isNull()).alias("accepted"),
        F.max("received_at").alias("last_received_at"),
    )
    h = history.filter(F.col("created_at") <= t)
    keys = p.select("station_id", "seq")
    stored = h.select("station_id", "seq").join(keys, ["station_id", "seq"], "left_semi").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("stored")
    )
    energy = integrate_power(meter_readings(h))
    usable = F.col("power_w").isNotNull()
    sw = energy.groupBy("station_id").agg(F.max_by("total_kwh", F.when(usable, F.struct("created_at", "seq"))).alias("total_kwh"))
    out = recv.join(stored, "station_id", "left").join(sw, "station_id", "left")
    stored_n = F.coalesce(F.col("stored"), F.lit(0).cast("bigint"))
    return out.select(
        "station_id",
        "received",
        stored_n.alias("stored"),
        (F.col("accepted") - stored_n).alias("backlog"),
        round_half_up(seconds_between(F.col("last_received_at"), t), 1).alias("age_s"),
        F.coalesce(round_half_up(F.col("total_kwh"), 3), F.lit(0.0)).alias("sw_kwh"),
    )


def logger_watchdog(packets: DataFrame, start, end, interval_s: int = 30) -> DataFrame:
    """Watchdog ticks every ``interval_s`` after ``start`` up to ``end``: per
    station seen in packets, cumulative packets since ``start``, age of the
    newest packet before the tick, and a stall flag when the count did not
    move since the previous tick (the first tick compares with 0)."""
    t0 = to_utc_timestamp_literal(start)
    t1 = to_utc_timestamp_literal(end)
    step = interval_s * MICROS_PER_SECOND
    p = packets.select("station_id", "seq", "received_at").dropDuplicates(["station_id", "seq"])
    us = F.unix_micros(F.col("received_at"))
    # Tick k covers [start + (k-1) * interval, start + k * interval).
    k = F.floor((us - F.unix_micros(t0)) / F.lit(step)).cast("bigint") + 1
    n_ticks = F.floor((F.unix_micros(t1) - F.unix_micros(t0)) / F.lit(step)).cast("bigint")
    per_tick = (
        p.filter((F.col("received_at") >= t0) & (F.col("received_at") < t1 + F.expr(f"INTERVAL {interval_s} SECONDS")))
        .withColumn("k", k)
        .filter(F.col("k") <= n_ticks)
        .groupBy("station_id", "k")
        .agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("newest"))
    )
    before = p.filter(F.col("received_at") < t0).groupBy("station_id").agg(F.max("received_at").alias("newest_before"))
    stations = p.select("station_id").distinct()
    grid = stations.select("station_id", F.explode(F.sequence(F.lit(1).cast("bigint"), n_ticks)).alias("k"))
    g = grid.join(per_tick, ["station_id", "k"], "left").join(before, "station_id", "left")
    w = Window.partitionBy("station_id").orderBy("k")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = g.withColumn("packets", F.sum(F.coalesce(F.col("n"), F.lit(0).cast("bigint"))).over(upto))
    g = g.withColumn("_newest", F.coalesce(F.last("newest", ignorenulls=True).over(upto), F.col("newest_before")))
    g = g.withColumn("tick", F.timestamp_micros(F.unix_micros(t0) + F.col("k") * F.lit(step)))
    prev = F.coalesce(F.lag("packets").over(w), F.lit(0).cast("bigint"))
    return g.select(
        "station_id",
        "tick",
        "packets",
        seconds_between(F.col("_newest"), F.col("tick")).alias("age_s"),
        (F.col("packets") == prev).alias("stalled"),
    )


def stalled_stations(packets: DataFrame, stations: DataFrame, as_of, window_s: int = 30) -> DataFrame:
    """Listed stations with no packet in the ``window_s`` seconds before
    ``as_of``, with their newest packet before ``as_of`` and its age."""
    t = to_utc_timestamp_literal(as_of)
    since = F.timestamp_micros(F.unix_micros(t) - F.lit(window_s * MICROS_PER_SECOND))
    p = packets.filter(F.col("received_at") < t).groupBy("station_id").agg(
        F.max("received_at").alias("last_received_at"),
        F.count_if(F.col("received_at") >= since).alias("_recent"),
    )
    s = stations.select("station_id").join(p, "station_id", "left")
    return s.filter(F.coalesce(F.col("_recent"), F.lit(0)) == 0).select(
        "station_id", "last_received_at", seconds_between(F.col("last_received_at"), t).alias("age_s")
    )
