"""Live state: the newest payload per topic, the station page and phases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapyard.functions import json as J
from swapyard.functions.text import format_uptime
from swapyard.functions.topics import HEARTBEAT_TOPIC, METER_TOPIC
from swapyard.operators.meter import power_source
from swapyard.operators.ordering import last_row

NEWEST = ("created_at", "seq")


def latest_by_topic(history: DataFrame) -> DataFrame:
    """Newest whole payload per station and exact topic.  ``max_by`` reduces
    each task's rows to one per topic before the shuffle."""
    return last_row(history.select("station_id", "topic", "seq", "created_at", "payload"), ["station_id", "topic"], NEWEST)


def newest_meter_and_heartbeat(history: DataFrame, order=NEWEST) -> DataFrame:
    """Per station: the newest meter payload and the newest heartbeat payload
    (whole payloads, never merged), in one aggregation."""
    rows = history.filter(F.col("topic").isin(METER_TOPIC, HEARTBEAT_TOPIC))
    rank = F.struct(*order)
    return rows.groupBy("station_id").agg(
        F.max_by(F.col("payload"), F.when(F.col("topic") == METER_TOPIC, rank)).alias("meter_payload"),
        F.max_by(F.col("payload"), F.when(F.col("topic") == HEARTBEAT_TOPIC, rank)).alias("heartbeat_payload"),
    )


def station_status(
    newest: DataFrame, stations: DataFrame, with_seconds: bool = False, stored_software: bool = False
) -> DataFrame:
    """Station figures from the newest meter and heartbeat payloads.

    A missing payload or key gives 0 (``OFFLINE`` for the system text); a
    present null or non-numeric value gives NULL.  No fallback keys.
    Software energy is current kW times uptime hours, unrounded; with
    ``stored_software`` it is instead the figure stored on the newest meter
    payload (``sw_calculated_energy``), as the older station page showed it.
    """
    s = stations.select("station_id").join(newest, "station_id", "left")
    mv = J.parse(
        F.col("meter_payload"), ("p_total", "energy", "gen1_mask", "gen2_mask", "sw_calculated_energy")
    )
    hv = J.parse(F.col("heartbeat_payload"), ("uptime", "system"))
    s = s.withColumn("_m", mv).withColumn("_h", hv)
    load_kw = J.number_or(F.col("_m"), "p_total", 0.0) / F.lit(1000.0)
    hw_wh = J.number_or(F.col("_m"), "energy", 0.0)
    uptime = F.when(J.is_missing(F.col("_h"), "uptime"), F.lit(0).cast("bigint")).otherwise(J.whole_number(F.col("_h"), "uptime"))
    system = F.when(J.is_missing(F.col("_h"), "system"), F.lit("OFFLINE")).otherwise(J.text(F.col("_h"), "system"))
    return s.select(
        "station_id",
        load_kw.alias("load_kw"),
        hw_wh.alias("hw_wh"),
        (hw_wh / F.lit(1000.0)).alias("hw_kwh"),
        uptime.alias("uptime_s"),
        format_uptime(uptime, with_seconds).alias("uptime_text"),
        system.alias("system"),
        (
            J.number_or(F.col("_m"), "sw_calculated_energy", 0.0)
            if stored_software
            else load_kw * (uptime.cast("double") / F.lit(3600.0))
        ).alias("sw_kwh"),
        power_source(F.col("_m")).alias("power_source"),
    )


def station_dashboard_live(history: DataFrame, stations: DataFrame) -> DataFrame:
    """The live station page: one row per listed station."""
    return station_status(newest_meter_and_heartbeat(history), stations)


def station_dashboard_stored(history: DataFrame, stations: DataFrame) -> DataFrame:
    """The older live station page, with the software energy that the ingest
    service stored on the newest meter row."""
    page = station_status(newest_meter_and_heartbeat(history), stations, stored_software=True)
    return page.select("station_id", "load_kw", "sw_kwh", "hw_wh", "uptime_text", "system", "power_source")


def phases_of(newest_meter: DataFrame) -> DataFrame:
    """Three rows per station from its newest meter payload
    (``station_id, payload``); none when the payload is ``{}``."""
    m = newest_meter.filter(F.col("payload").isNotNull() & (F.regexp_replace(F.col("payload"), r"\s", "") != "{}"))
    m = m.withColumn("_v", J.parse(F.col("payload"), ("v1", "v2", "v3", "i1", "i2", "i3")))

    def num(key):
        return J.number_or(F.col("_v"), key, 0.0)

    phases = F.array(
        *[F.struct(F.lit(i).alias("phase"), num(f"v{i}").alias("voltage"), num(f"i{i}").alias("current")) for i in (1, 2, 3)]
    )
    return m.select("station_id", F.inline(phases))


def phase_readings(history: DataFrame) -> DataFrame:
    """Phase voltage and current of each station's newest meter payload."""
    newest = history.filter(F.col("topic") == METER_TOPIC).groupBy("station_id").agg(
        F.max_by("payload", F.struct(*NEWEST)).alias("payload")
    )
    return phases_of(newest)
