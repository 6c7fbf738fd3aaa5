"""Battery packs: traces, ids, summaries, stays and health trends.

Two sources describe packs: stored slot payloads in history, and the flat
``slot_analytics`` readings.  The first dashboard keeps placeholder ids
(``""``, ``Unknown``); the second drops them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapyard.functions import json as J
from swapyard.functions.time import MICROS_PER_DAY, date_literal, utc_date
from swapyard.functions.topics import is_loose_slot, is_strict_slot, slot_address
from swapyard.operators.ordering import with_rank
from swapyard.operators.sequence import by_time, ordered_scan

# A pack reports from one slot at a time, so no pack is a hot key: fixed
# ten-minute buckets bound every task without a sizing pass over parsed rows.
PACK_BUCKET_S = 600
from swapyard.operators.slots import valid_pack_id
from swapyard.sources.tables import distinct_copies, on_day

ANALYTICS_COLUMNS = (
    "station_id",
    "seq",
    "created_at",
    "dcu_id",
    "slot_id",
    "bms_id",
    "soc",
    "soh",
    "bms_v",
    "bms_i",
    "instantaneous_slot_efficiency",
)


def on_utc_day_ts(df: DataFrame, day, column: str = "created_at") -> DataFrame:
    """Rows whose timestamp falls on a UTC day, as a range the Parquet reader
    can use to skip row groups."""
    if day is None:
        return df
    start = F.timestamp_micros(F.unix_date(date_literal(day)).cast("bigint") * F.lit(MICROS_PER_DAY))
    end = F.timestamp_micros((F.unix_date(date_literal(day)).cast("bigint") + 1) * F.lit(MICROS_PER_DAY))
    return df.filter((F.col(column) >= start) & (F.col(column) < end))


def not_nan(c: Column) -> Column:
    """NaN as NULL, so aggregates skip it."""
    return F.when(~F.isnan(c), c)


def battery_trace(history: DataFrame, bms_id: str, day=None) -> DataFrame:
    """One pack's readings on strict slot topics, across slots and stations."""
    rows = on_day(history, day).filter(is_strict_slot(F.col("topic"))).withColumn("_v", J.parse(F.col("payload"), ("bms_id", "soc", "bms_v", "bms_i")))
    rows = rows.filter(J.string(F.col("_v"), "bms_id") == F.lit(bms_id))
    return rows.select(
        "station_id",
        "seq",
        "created_at",
        "topic",
        J.number(F.col("_v"), "soc").alias("soc"),
        J.number(F.col("_v"), "bms_v").alias("voltage"),
        J.number(F.col("_v"), "bms_i").alias("current"),
    ).orderBy("station_id", "created_at", "seq")


def distinct_battery_ids(history: DataFrame, day=None) -> DataFrame:
    """Distinct ids seen on strict slot topics per day, placeholders kept."""
    rows = on_day(history, day).filter(is_strict_slot(F.col("topic")))
    ids = rows.select("event_date", J.text(J.parse(F.col("payload"), ("bms_id",)), "bms_id").alias("bms_id"))
    return ids.filter(F.col("bms_id").isNotNull()).distinct()


def slot_history_day(slot_analytics: DataFrame, day=None) -> DataFrame:
    """Flat readings of one UTC day (or all), copies kept, in time order."""
    return on_utc_day_ts(slot_analytics, day).select(*ANALYTICS_COLUMNS).orderBy("station_id", "created_at", "seq")


def valid_pack_ids(slot_analytics: DataFrame, day=None) -> DataFrame:
    """Valid ids per day in order of first appearance across the fleet."""
    rows = on_utc_day_ts(slot_analytics, day).filter(valid_pack_id(F.col("bms_id")))
    first = rows.groupBy(utc_date(F.col("created_at")).alias("day"), "bms_id").agg(
        F.min(F.struct("created_at", "seq")).alias("_f")
    )
    first = first.select("day", "bms_id", F.col("_f.created_at").alias("first_seen_at"), F.col("_f.seq").alias("first_seq"))
    return with_rank(first, ["day"], ["first_seen_at", "first_seq", "bms_id"])


def pack_timeline(slot_analytics: DataFrame, bms_id: str, day=None) -> DataFrame:
    """One pack's slot analytics readings in time order, copies kept."""
    rows = on_utc_day_ts(slot_analytics, day).filter(F.col("bms_id") == F.lit(bms_id))
    return rows.select(
        "station_id", "seq", "created_at", "dcu_id", "slot_id", "soc", "bms_v", "bms_i", "soh", "instantaneous_slot_efficiency"
    ).orderBy("created_at", "seq")


def pack_summary(slot_analytics: DataFrame, day=None, bms_id: str | None = None) -> DataFrame:
    """Per valid pack and day: readings, peak SOC, SOH of the last reading
    (even when NULL) and mean efficiency, NULL and NaN skipped."""
    rows = on_utc_day_ts(slot_analytics, day).filter(valid_pack_id(F.col("bms_id")))
    if bms_id is not None:
        rows = rows.filter(F.col("bms_id") == F.lit(bms_id))
    rows = distinct_copies(rows)
    return rows.groupBy(utc_date(F.col("created_at")).alias("day"), "bms_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max(not_nan(F.col("soc"))).alias("max_soc"),
        not_nan(F.max_by("soh", F.struct("created_at", "seq"))).alias("last_soh"),
        F.avg(not_nan(F.col("instantaneous_slot_efficiency"))).alias("mean_efficiency"),
    )


def _history_pack_readings(history: DataFrame) -> DataFrame:
    """Slot rows whose ``bms_id`` is text other than ``""`` and ``Unknown``."""
    rows = history.filter(is_loose_slot(F.col("topic"))).withColumn("_v", J.parse(F.col("payload"), ("bms_id", "soc")))
    rack, slot = slot_address(F.col("topic"))
    bms = J.string(F.col("_v"), "bms_id")
    return rows.select(
        "station_id",
        "seq",
        "created_at",
        "topic",
        rack.alias("dcu_id"),
        slot.alias("slot_id"),
        bms.alias("bms_id"),
        J.number(F.col("_v"), "soc").alias("soc"),
    ).filter(valid_pack_id(F.col("bms_id")))


def pack_last_seen(history: DataFrame) -> DataFrame:
    """Newest reading of each pack over the fleet, and its reading count."""
    rows = _history_pack_readings(history)
    last = rows.groupBy("bms_id").agg(
        F.max_by(
            F.struct("station_id", "seq", "created_at", "topic", "dcu_id", "slot_id", "soc"),
            F.struct("created_at", "seq", "station_id"),
        ).alias("_n"),
        F.count(F.lit(1)).alias("readings"),
    )
    return last.select(
        "bms_id", "_n.station_id", "_n.seq", "_n.created_at", "_n.topic", "_n.dcu_id", "_n.slot_id", "_n.soc", "readings"
    )


def pack_slot_stays(history: DataFrame, bucket_s: int = PACK_BUCKET_S) -> DataFrame:
    """Maximal runs of consecutive readings of a pack at one station, rack
    and slot.  A run starts where the location differs from the previous
    reading; each reading carries its run's first reading forward."""
    rows = _history_pack_readings(history).filter(F.col("dcu_id").isNotNull() & F.col("slot_id").isNotNull())
    rows = rows.withColumn("loc", F.struct("station_id", "dcu_id", "slot_id"))
    order = ["created_at", "seq", "station_id"]
    bucket = by_time("created_at", bucket_s)
    x = ordered_scan(rows, ["bms_id"], order, bucket, lags=["loc"])
    start = F.when(
        F.col("prev_loc").isNull() | (F.col("prev_loc") != F.col("loc")), F.struct(*[F.col(c) for c in order])
    )
    x = x.withColumn("_start", start).drop("prev_loc")
    x = ordered_scan(x, ["bms_id"], order, bucket, carry_forward={"run": F.col("_start")})
    rank = F.struct(*[F.col(c) for c in order])
    stays = x.groupBy("bms_id", "run").agg(
        F.first("loc").alias("loc"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count(F.lit(1)).alias("readings"),
        F.min_by("soc", rank).alias("soc_first"),
        F.max_by("soc", rank).alias("soc_last"),
    )
    return stays.select(
        "bms_id", "loc.station_id", "loc.dcu_id", "loc.slot_id", "first_at", "last_at", "readings", "soc_first", "soc_last"
    )


def pack_health_trend(slot_analytics: DataFrame) -> DataFrame:
    """First and last reported state of health per pack and their change,
    with the days and stations the pack was seen on."""
    rows = distinct_copies(slot_analytics.filter(valid_pack_id(F.col("bms_id"))))
    soh = not_nan(F.col("soh"))
    rank = F.when(soh.isNotNull(), F.struct("created_at", "seq"))
    agg = rows.groupBy("bms_id").agg(
        F.min_by(F.struct(F.col("created_at").alias("at"), soh.alias("soh")), rank).alias("_first"),
        F.max_by(F.struct(F.col("created_at").alias("at"), soh.alias("soh")), rank).alias("_last"),
        F.count_distinct(utc_date(F.col("created_at"))).alias("days"),
        F.count_distinct("station_id").alias("stations"),
    )
    return agg.filter(F.col("_first").isNotNull()).select(
        "bms_id",
        F.col("_first.at").alias("first_at"),
        F.col("_first.soh").alias("first_soh"),
        F.col("_last.at").alias("last_at"),
        F.col("_last.soh").alias("last_soh"),
        (F.col("_last.soh") - F.col("_first.soh")).alias("change"),
        "days",
        "stations",
    )


def slot_analytics_pack_day(slot_analytics: DataFrame) -> DataFrame:
    """Per station, rack, slot and day: readings, distinct valid packs and
    mean efficiency (NULL groups and off-grid numbers kept)."""
    rows = distinct_copies(slot_analytics)
    pack = F.when(valid_pack_id(F.col("bms_id")), F.col("bms_id"))
    return rows.groupBy("station_id", "dcu_id", "slot_id", utc_date(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(pack).alias("packs"),
        F.avg(not_nan(F.col("instantaneous_slot_efficiency"))).alias("mean_efficiency"),
    )


def approx_distinct_packs_daily(slot_analytics: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Estimated distinct valid packs per station-day from mergeable theta
    sketches.  A sketch keeps 64-bit hashes, so up to ``2 ** lg_entries`` packs
    are counted exactly; beyond that the standard error is about 0.8%.  Copies
    of a row do not change a sketch."""
    pack = F.when(valid_pack_id(F.col("bms_id")), F.col("bms_id"))
    agg = slot_analytics.groupBy("station_id", utc_date(F.col("created_at")).alias("day")).agg(
        F.theta_sketch_agg(pack, lg_entries).alias("_sketch")
    )
    return agg.select("station_id", "day", F.theta_sketch_estimate("_sketch").cast("bigint").alias("packs"))


def pack_charge_sessions(history: DataFrame, bucket_s: int = PACK_BUCKET_S) -> DataFrame:
    """Charging sessions of each pack: maximal runs of consecutive readings
    of the pack at one station, rack and slot whose current is above 0.5 A
    (the current rule; a missing current reads as 0).  A reading elsewhere or
    below the threshold ends the session.  Per session: start time and the
    first reading's ``seq`` (readings can share a timestamp), end time,
    readings, SOC at start and end and its gain, and mean current."""
    rows = history.filter(is_loose_slot(F.col("topic"))).withColumn(
        "_v", J.parse(F.col("payload"), ("bms_id", "soc", "bms_i"))
    )
    rack, slot = slot_address(F.col("topic"))
    rows = rows.select(
        "station_id",
        "seq",
        "created_at",
        rack.alias("dcu_id"),
        slot.alias("slot_id"),
        J.string(F.col("_v"), "bms_id").alias("bms_id"),
        J.number(F.col("_v"), "soc").alias("soc"),
        J.number_or(F.col("_v"), "bms_i", 0.0).alias("bms_i"),
    ).filter(valid_pack_id(F.col("bms_id")) & F.col("dcu_id").isNotNull() & F.col("slot_id").isNotNull())
    rows = rows.withColumn("state", F.struct("station_id", "dcu_id", "slot_id", (F.col("bms_i") > F.lit(0.5)).alias("charging")))
    order = ["created_at", "seq", "station_id"]
    bucket = by_time("created_at", bucket_s)
    x = ordered_scan(rows, ["bms_id"], order, bucket, lags=["state"])
    start = F.when(F.col("prev_state").isNull() | (F.col("prev_state") != F.col("state")), F.struct(*[F.col(c) for c in order]))
    x = ordered_scan(x.withColumn("_start", start).drop("prev_state"), ["bms_id"], order, bucket, carry_forward={"run": F.col("_start")})
    x = x.filter(F.col("state.charging"))
    rank = F.struct(*[F.col(c) for c in order])
    runs = x.groupBy("bms_id", "run").agg(
        F.first("state").alias("state"),
        F.min("created_at").alias("started_at"),
        F.min_by("seq", rank).alias("first_seq"),
        F.max("created_at").alias("ended_at"),
        F.count(F.lit(1)).alias("readings"),
        F.min_by("soc", rank).alias("soc_start"),
        F.max_by("soc", rank).alias("soc_end"),
        F.avg("bms_i").alias("mean_current_a"),
    )
    return runs.select(
        "bms_id",
        "state.station_id",
        "state.dcu_id",
        "state.slot_id",
        "started_at",
        "first_seq",
        "ended_at",
        "readings",
        "soc_start",
        "soc_end",
        (F.col("soc_end") - F.col("soc_start")).alias("soc_gained"),
        "mean_current_a",
    )
