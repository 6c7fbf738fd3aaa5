"""The fleet's daily operations report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapyard.functions.time import MICROS_PER_SECOND, utc_date
from swapyard.functions.topics import is_meter
from swapyard.operators.energy import DEFAULT_MAX_GAP_S, WUS_PER_KWH, integrate_power, meter_readings
from swapyard.operators.heartbeat import heartbeat_reboots
from swapyard.operators.meter import station_history
from swapyard.operators.positions import battery_swaps, slot_fault_episodes
from swapyard.operators.sequence import by_time, ordered_scan

DAY = ["station_id", "event_date"]


def metered_time(history: DataFrame, max_gap_s: float = DEFAULT_MAX_GAP_S) -> DataFrame:
    """Microseconds per station and day between consecutive meter rows less
    than ``max_gap_s`` apart, counted on the later row's day."""
    rows = history.filter(is_meter(F.col("topic"))).select(*DAY, "seq", "created_at")
    x = ordered_scan(rows, ["station_id"], ["created_at", "seq"], by_time("created_at"), lags=["created_at"])
    gap = F.unix_micros("created_at") - F.unix_micros("prev_created_at")
    return x.groupBy(*DAY).agg(F.sum(F.when(gap < int(max_gap_s * MICROS_PER_SECOND), gap)).alias("metered_us"))


def fleet_daily_report(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Per listed station and day of the history, silent stations included:
    software energy added, peak load (NULL without meter rows), metered
    seconds, reboots, battery swaps and slot fault episodes."""

    def count(events: DataFrame, at: str, name: str) -> DataFrame:
        return events.groupBy("station_id", utc_date(F.col(at)).alias("event_date")).agg(F.count("*").alias(name))

    energy = integrate_power(meter_readings(history)).groupBy(*DAY).agg(F.sum("inc_wus").alias("added_wus"))
    load = station_history(history, sort=False).groupBy("station_id", utc_date(F.col("created_at")).alias("event_date"))
    figures = [
        load.agg(F.max("p_total_kw").alias("peak_kw")),
        metered_time(history),
        count(heartbeat_reboots(history), "created_at", "reboots"),
        count(battery_swaps(history), "inserted_at", "swaps"),
        count(slot_fault_episodes(history), "started_at", "fault_episodes"),
    ]
    # One row per calendar day, however large the history is.
    days = sorted(row.event_date for row in history.select("event_date").distinct().collect() if row.event_date)
    report = stations.select("station_id").distinct().withColumn(
        "event_date", F.explode(F.array(*[F.lit(day) for day in days]).cast("array<date>"))
    )
    for figure in [energy, *figures]:
        report = report.join(figure, DAY, "left")

    def or_zero(name: str):
        return F.coalesce(F.col(name), F.lit(0))

    return report.select(
        *DAY,
        (or_zero("added_wus") / F.lit(WUS_PER_KWH)).alias("sw_added_kwh"),
        "peak_kw",
        (or_zero("metered_us") / F.lit(float(MICROS_PER_SECOND))).alias("metered_s"),
        *[or_zero(name).alias(name) for name in ("reboots", "swaps", "fault_episodes")],
    )
