"""Stalls of a station's feed: whole intervals without a packet.

What is known of a station is kept as *runs*: maximal runs of intervals with
packets, each with its packets counted and its last heartbeat.  Runs of
earlier and of new packets merge in any order, so a packet that comes late
shortens, splits or removes a stall that was reported before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapyard.functions import json as J
from swapyard.functions.text import format_uptime_clock
from swapyard.functions.time import MICROS_PER_SECOND
from swapyard.functions.topics import is_heartbeat
from swapyard.sources.packets import rejection_reason

INTERVAL_S = 30


def signs_of_life(packets: DataFrame) -> DataFrame:
    """``station_id, seq, received_at`` of packets of any topic, malformed
    ones too, and the ``uptime`` that a valid heartbeat sets: 0 if the key is
    missing, NULL if it leaves the uptime unchanged."""
    text, v = F.col("value").cast("string"), F.col("_v")
    valid = is_heartbeat(F.col("topic")) & rejection_reason(F.col("value")).isNull()
    parsed = packets.withColumn("_v", F.when(valid, J.parse(text, ("uptime",))))
    uptime = F.when(J.is_missing(v, "uptime"), F.lit(0).cast("bigint")).otherwise(J.whole_number(v, "uptime"))
    return parsed.select("station_id", "seq", "received_at", F.when(v.isNotNull(), uptime).alias("uptime"))


def activity_runs(signs: DataFrame, interval_s: int = INTERVAL_S) -> DataFrame:
    """One run for each station and interval with packets (each packet once)."""
    interval = F.floor(F.unix_micros("received_at") / F.lit(interval_s * MICROS_PER_SECOND))
    heartbeat = F.when(F.col("uptime").isNotNull(), F.struct("received_at", "seq", "uptime"))
    return signs.groupBy("station_id", interval.alias("first_interval")).agg(
        F.count(F.lit(1)).alias("packets"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.max(heartbeat).alias("heartbeat"),
    ).select("station_id", "first_interval", F.col("first_interval").alias("last_interval"), "packets", "first_at", "last_at", "heartbeat")


def merged_runs(runs: DataFrame) -> DataFrame:
    """Runs that touch or overlap as one."""
    in_order = Window.partitionBy("station_id").orderBy("first_interval", "last_interval")
    reach = F.max("last_interval").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_interval") > reach + 1, F.lit(True))
    numbered = runs.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(in_order))
    merged = numbered.groupBy("station_id", "_run").agg(
        F.min("first_interval").alias("first_interval"),
        F.max("last_interval").alias("last_interval"),
        F.sum("packets").alias("packets"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.max("heartbeat").alias("heartbeat"),
    )
    return merged.drop("_run")


def stall_alerts(runs: DataFrame, interval_s: int = INTERVAL_S) -> DataFrame:
    """One row for each stall that was to be warned about by the time of the
    newest packet of all stations: when, the packets around it (``resumed_at``
    is NULL while it lasts), the packets until then and the controller's
    runtime by its last heartbeat."""
    newest = runs.agg(F.unix_micros(F.max("last_at"))).first()[0]
    in_order = Window.partitionBy("station_id").orderBy("first_interval")
    # The first silent interval is over two intervals after the start of the last active one.
    warned = (F.col("last_interval") + 2) * F.lit(interval_s * MICROS_PER_SECOND)
    found = runs.select(
        "station_id",
        warned.alias("_warned"),
        F.timestamp_micros(warned).alias("warned_at"),
        F.col("last_at").alias("last_packet_at"),
        F.lead("first_at").over(in_order).alias("resumed_at"),
        F.sum("packets").over(in_order).alias("packets"),
        format_uptime_clock(F.coalesce(F.max("heartbeat").over(in_order)["uptime"], F.lit(0))).alias("runtime"),
    )
    return found.where(F.col("_warned") <= F.lit(newest).cast("bigint")).drop("_warned")
