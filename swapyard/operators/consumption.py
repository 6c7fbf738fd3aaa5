"""Energy that stations consumed, by their hardware registers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapyard.functions import json as J
from swapyard.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND
from swapyard.functions.topics import is_meter
from swapyard.operators.energy import DEFAULT_MAX_GAP_S, raw_energy_kwh
from swapyard.operators.sequence import DEFAULT_BUCKET_S, by_time, ordered_scan

REGISTER_KEYS = ("energy", "hw_energy", "hw")


def register_readings(history: DataFrame) -> DataFrame:
    """``station_id, seq, created_at, kwh`` of meter rows with a usable
    register value.  One that is missing or no number is no reading of 0."""
    v = F.col("_v")
    present = J.is_present(v, REGISTER_KEYS[0]) | J.is_present(v, REGISTER_KEYS[1]) | J.is_present(v, REGISTER_KEYS[2])
    meter = history.filter(is_meter(F.col("topic"))).withColumn("_v", J.parse(F.col("payload"), REGISTER_KEYS))
    read = meter.select("station_id", "seq", "created_at", F.when(present, raw_energy_kwh(v)).alias("kwh"))
    return read.filter(F.col("kwh").isNotNull())


def hourly_consumption(history: DataFrame, estimated_from_s: float = DEFAULT_MAX_GAP_S, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Consumption of every station and UTC hour from its first register
    reading to its last: ``kwh``, the part that is ``estimated_kwh`` and the
    number of ``readings``.

    What the register gained between two readings is spread evenly over the
    time between them, outages included; from ``estimated_from_s`` seconds on
    that is an estimate.  A fall counts as negative, but one to below half the
    value is a reset of the register and adds nothing.
    """
    x = ordered_scan(register_readings(history), ["station_id"], ["created_at", "seq"], by_time("created_at", bucket_s), lags=["created_at", "kwh"])
    hour_of = lambda t: F.floor(t / F.lit(MICROS_PER_HOUR))
    now, before, change = F.unix_micros("created_at"), F.unix_micros("prev_created_at"), F.col("kwh") - F.col("prev_kwh")
    reset = (change < 0) & (F.col("kwh") < F.col("prev_kwh") / 2)
    steps = x.select(
        "station_id", now.alias("end"), F.coalesce(before, now).alias("start"), F.when(reset | change.isNull(), 0.0).otherwise(change).alias("change")
    )
    # An interval that crosses hours gives each of them its share.
    hours = steps.select("*", F.explode(F.sequence(hour_of(F.col("start")), hour_of(F.col("end")))).alias("h"))
    lasts, within = F.col("end") - F.col("start"), F.least("end", (F.col("h") + 1) * MICROS_PER_HOUR) - F.greatest("start", F.col("h") * MICROS_PER_HOUR)
    share = F.col("change") * F.when(lasts > 0, within / lasts).otherwise(1.0)
    return hours.groupBy("station_id", F.timestamp_micros(F.col("h") * MICROS_PER_HOUR).alias("hour")).agg(
        F.sum(share).alias("kwh"),
        F.sum(F.when(lasts >= F.lit(int(estimated_from_s * MICROS_PER_SECOND)), share).otherwise(0.0)).alias("estimated_kwh"),
        F.count_if(F.col("h") == hour_of(F.col("end"))).alias("readings"),
    )
