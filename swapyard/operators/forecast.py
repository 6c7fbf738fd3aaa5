"""Expected load of every station for the hours to come.

A station's load follows the hour of the day, and on some days of the week
another pattern.  Both are learned from its past hours, each as far as the
hours support it: an estimate from few hours is drawn toward the coarser one,
by how much hours of the same kind differ from each other against how much
the kinds differ.  That proportion is measured over the whole fleet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapyard.functions.time import utc_hour
from swapyard.operators.energy import meter_readings

WEEK_HOURS = 168
HOUR_S = 3600


def hourly_load(history: DataFrame) -> DataFrame:
    """Mean load in kW of every station and UTC hour with a usable reading."""
    usable = meter_readings(history).where("power_w is not null")
    return usable.groupBy("station_id", utc_hour(F.col("created_at")).alias("hour")).agg((F.avg("power_w") / 1000).alias("kw"))


def _drawn(cells: DataFrame, coarse: str, fine: str) -> DataFrame:
    """``fine``: each cell's mean, drawn toward ``coarse``.  Cells have their
    mean, the variance of their hours and the number of ``hours``."""
    several = F.col("hours") > 1
    spread = cells.agg(
        F.coalesce(F.sum(F.when(several, F.col("variance") * (F.col("hours") - 1))) / F.sum(F.when(several, F.col("hours") - 1)), F.lit(0.0)).alias("_within"),
        F.avg((F.col("mean") - F.col(coarse)) ** 2).alias("_apart"),
        F.avg(1 / F.col("hours")).alias("_share"),
    ).first()
    within, apart = spread["_within"], spread["_apart"] or 0.0
    # What is left of the distance between cells once chance is taken off.
    between = max(apart - within * (spread["_share"] or 0.0), 1e-9 * (within + 1e-9))
    trust = F.col("hours") / (F.col("hours") + F.lit(within / between))
    return cells.withColumn(fine, F.col(coarse) + trust * (F.col("mean") - F.col(coarse)))


def station_load_forecast(hourly: DataFrame, hours: int = WEEK_HOURS) -> DataFrame:
    """``station_id``, ``hour`` and the expected mean ``load_kw`` for each of
    the ``hours`` after the newest hour of any station.  Every station with an
    hour of load gets all of them, however old its last one is."""
    newest = hourly.agg(F.unix_micros(F.max("hour"))).first()[0]
    number = F.floor(F.unix_micros("hour") / F.lit(HOUR_S * 1_000_000))
    rows = hourly.withColumn("of_day", F.pmod(number, F.lit(24))).withColumn("of_week", F.pmod(number, F.lit(WEEK_HOURS)))

    def cells(*kind: str) -> DataFrame:
        return rows.groupBy("station_id", *kind).agg(F.avg("kw").alias("mean"), F.var_samp("kw").alias("variance"), F.count("*").alias("hours"))

    station = rows.groupBy("station_id").agg(F.avg("kw").alias("by_station"))
    daily = _drawn(cells("of_day").join(station, "station_id"), "by_station", "by_day").select("station_id", "of_day", "by_day")
    weekly = cells("of_week", "of_day").join(daily, ["station_id", "of_day"])
    weekly = _drawn(weekly, "by_day", "by_week").select("station_id", "of_week", "by_week")
    ahead = F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("ahead")
    at: Column = F.lit(newest).cast("bigint") + F.col("ahead").cast("bigint") * F.lit(HOUR_S * 1_000_000)
    coming = station.select("station_id", "by_station", ahead).withColumn("hour", F.timestamp_micros(at)).withColumn("of_day", F.pmod(number, F.lit(24))).withColumn("of_week", F.pmod(number, F.lit(WEEK_HOURS)))
    found = coming.join(daily, ["station_id", "of_day"], "left").join(weekly, ["station_id", "of_week"], "left")
    return found.select("station_id", "hour", F.coalesce("by_week", "by_day", "by_station").alias("load_kw"))
