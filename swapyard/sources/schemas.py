"""Declared schemas of the telemetry tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PACKETS = StructType(
    [
        StructField("station_id", StringType(), False),
        StructField("seq", LongType(), False),
        StructField("received_at", TimestampType(), False),
        StructField("topic", StringType(), False),
        StructField("value", BinaryType(), True),
    ]
)

HISTORY = StructType(
    [
        StructField("station_id", StringType(), False),
        StructField("seq", LongType(), False),
        StructField("created_at", TimestampType(), False),
        StructField("topic", StringType(), False),
        StructField("payload", StringType(), False),
        StructField("event_date", DateType(), False),
    ]
)

SLOT_ANALYTICS = StructType(
    [
        StructField("station_id", StringType(), False),
        StructField("seq", LongType(), False),
        StructField("created_at", TimestampType(), False),
        StructField("dcu_id", IntegerType(), True),
        StructField("slot_id", IntegerType(), True),
        StructField("bms_id", StringType(), True),
        StructField("soc", DoubleType(), True),
        StructField("soh", DoubleType(), True),
        StructField("bms_v", DoubleType(), True),
        StructField("bms_i", DoubleType(), True),
        StructField("instantaneous_slot_efficiency", DoubleType(), True),
    ]
)

STATIONS = StructType(
    [
        StructField("station_id", StringType(), False),
        StructField("site_name", StringType(), True),
        StructField("racks", IntegerType(), False),
        StructField("slots_per_rack", IntegerType(), False),
        StructField("commissioned_at", TimestampType(), False),
    ]
)

DECODED = StructType(
    [
        StructField("station_id", StringType(), False),
        StructField("seq", LongType(), False),
        StructField("received_at", TimestampType(), False),
        StructField("topic", StringType(), False),
        StructField("accepted", BooleanType(), False),
        StructField("reason", StringType(), True),
        StructField("payload", StringType(), True),
    ]
)

QUARANTINE = StructType(
    [
        StructField("station_id", StringType(), False),
        StructField("seq", LongType(), False),
        StructField("received_at", TimestampType(), False),
        StructField("topic", StringType(), False),
        StructField("reason", StringType(), False),
        StructField("value", BinaryType(), True),
        StructField("event_date", DateType(), False),
    ]
)

TABLES = {
    "packets": PACKETS,
    "telemetry_history": HISTORY,
    "slot_analytics": SLOT_ANALYTICS,
    "stations": STATIONS,
}
