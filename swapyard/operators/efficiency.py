"""Filling missing slot efficiency from a model learnt on slot readings.

The model is a hierarchy of shrunken means: fleet, station, then station and
slot position.  Each level's mean is pulled towards its parent's estimate
with a weight of ``prior_rows`` pseudo-readings, so positions with few
readings borrow strength from their station and the fleet, and well-observed
positions keep their own level.  It is learnt with grouped aggregations, so
training cost grows linearly with the readings and the model table is one row
per position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapyard.sources.tables import distinct_copies

EFFICIENCY = "instantaneous_slot_efficiency"


def _known(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def fit_efficiency_model(readings: DataFrame, prior_rows: float = 20.0) -> DataFrame:
    """Model table: ``station_id, dcu_id, slot_id, predicted_efficiency``, plus
    station-level rows (``dcu_id`` and ``slot_id`` NULL, ``level='station'``)
    for positions never observed.  ``readings`` must have the efficiency
    column; rows where it is NULL or NaN are ignored."""
    train = readings.filter(_known(F.col(EFFICIENCY)))
    # The fleet mean is one number; it is computed once and used as a literal.
    fleet_mean = train.agg(F.avg(EFFICIENCY)).first()[0]
    fleet = F.lit(fleet_mean).cast("double")
    station = train.groupBy("station_id").agg(F.sum(EFFICIENCY).alias("s_sum"), F.count(F.lit(1)).alias("s_n"))
    station = station.select(
        "station_id",
        ((F.col("s_sum") + F.lit(prior_rows) * fleet) / (F.col("s_n") + F.lit(prior_rows))).alias("station_est"),
    )
    slot = train.groupBy("station_id", "dcu_id", "slot_id").agg(F.sum(EFFICIENCY).alias("p_sum"), F.count(F.lit(1)).alias("p_n"))
    slot = slot.join(station, "station_id").select(
        "station_id",
        "dcu_id",
        "slot_id",
        ((F.col("p_sum") + F.lit(prior_rows) * F.col("station_est")) / (F.col("p_n") + F.lit(prior_rows))).alias(
            "predicted_efficiency"
        ),
        F.lit("slot").alias("level"),
    )
    station_rows = station.select(
        "station_id",
        F.lit(None).cast("int").alias("dcu_id"),
        F.lit(None).cast("int").alias("slot_id"),
        F.col("station_est").alias("predicted_efficiency"),
        F.lit("station").alias("level"),
    )
    return slot.unionByName(station_rows).withColumn("fleet_mean", fleet)


def apply_efficiency_model(readings: DataFrame, model: DataFrame) -> DataFrame:
    """Predict every reading's efficiency (position estimate, else the
    station's, else the fleet mean) and fill it where it is NULL or NaN."""
    slot_m = model.filter(F.col("level") == "slot").select(
        "station_id", "dcu_id", "slot_id", F.col("predicted_efficiency").alias("_p_slot")
    )
    station_m = model.filter(F.col("level") == "station").select("station_id", F.col("predicted_efficiency").alias("_p_station"))
    fleet_mean = model.agg(F.first("fleet_mean", ignorenulls=True)).first()[0]
    x = readings.join(slot_m, ["station_id", "dcu_id", "slot_id"], "left").join(station_m, "station_id", "left")
    pred = F.coalesce(F.col("_p_slot"), F.col("_p_station"), F.lit(fleet_mean).cast("double"))
    known = _known(F.col(EFFICIENCY))
    return x.select(
        "station_id",
        "seq",
        "created_at",
        "dcu_id",
        "slot_id",
        "bms_id",
        EFFICIENCY,
        pred.alias("predicted_efficiency"),
        F.when(known, F.col(EFFICIENCY)).otherwise(pred).alias("filled_efficiency"),
        (~known).alias("filled"),
    )


def slot_efficiency_model(slot_analytics: DataFrame, prior_rows: float = 20.0) -> DataFrame:
    """Learn the model from all readings and fill every reading (copies of a
    reading counted once)."""
    readings = distinct_copies(slot_analytics)
    return apply_efficiency_model(readings, fit_efficiency_model(readings, prior_rows))
