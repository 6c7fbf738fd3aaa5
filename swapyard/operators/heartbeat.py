"""Controller heartbeats (topic exactly ``SMN/HEARTBEAT``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapyard.functions import json as J
from swapyard.functions.topics import is_heartbeat
from swapyard.operators.sequence import DEFAULT_BUCKET_S, by_time, ordered_scan



def heartbeat_reboots(history: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Heartbeats whose uptime is below the previous valid heartbeat's uptime,
    with the boot time they imply."""
    hb = (
        history.filter(is_heartbeat(F.col("topic")))
        .withColumn("uptime_s", J.whole_number(J.parse(F.col("payload"), ("uptime",)), "uptime"))
        .filter(F.col("uptime_s").isNotNull())
        .select("station_id", "seq", "created_at", "uptime_s")
    )
    x = ordered_scan(hb, ["station_id"], ["created_at", "seq"], by_time("created_at", bucket_s), lags=["uptime_s"])
    return x.filter(F.col("uptime_s") < F.col("prev_uptime_s")).select(
        "station_id",
        "seq",
        "created_at",
        F.col("prev_uptime_s").alias("previous_uptime_s"),
        "uptime_s",
        F.timestamp_micros(F.try_subtract(F.unix_micros(F.col("created_at")), F.try_multiply(F.col("uptime_s"), F.lit(1_000_000)))).alias("boot_at"),
    )


def heartbeat_status_changes(history: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Each station's first heartbeat and every change of its system status
    (``OFFLINE`` when the key is missing or not text)."""
    hb = history.filter(is_heartbeat(F.col("topic"))).select(
        "station_id",
        "seq",
        "created_at",
        F.coalesce(J.string(J.parse(F.col("payload"), ("system",)), "system"), F.lit("OFFLINE")).alias("status"),
    )
    x = ordered_scan(hb, ["station_id"], ["created_at", "seq"], by_time("created_at", bucket_s), lags=["status", "seq"])
    return x.filter(F.col("prev_seq").isNull() | (F.col("prev_status") != F.col("status"))).select(
        "station_id", "seq", "created_at", F.col("prev_status").alias("previous_status"), "status"
    )
