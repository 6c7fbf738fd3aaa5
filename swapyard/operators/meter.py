"""Meter series read from stored history (topic exactly ``SMN/EDU``).

Two dashboards read the meter differently:

* the station page takes the first of ``p_total``, ``active_load`` that is
  present and not null (0 if none) and the first of ``energy``, ``hw_energy``,
  ``hw`` for the register; a present non-numeric value gives NULL and stops
  the chain;
* the archive page reads ``p_total``, ``energy`` and ``sw_calculated_energy``
  only, with no fallbacks and no defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapyard.functions import json as J
from swapyard.functions.time import seconds_between, utc_hour
from swapyard.functions.topics import is_meter
from swapyard.operators.energy import raw_energy_kwh
from swapyard.operators.sequence import DEFAULT_BUCKET_S, by_time, ordered_scan

from swapyard.sources.tables import on_day

SERIES_ORDER = ("station_id", "created_at", "seq")


def _meter_rows(history: DataFrame, day=None, keys=J.METER_KEYS) -> DataFrame:
    return on_day(history, day).filter(is_meter(F.col("topic"))).withColumn("_v", J.parse(F.col("payload"), keys))


def load_kw(v: Column) -> Column:
    """Load in kW by the station page's rule (``p_total``, else ``active_load``, else 0)."""
    return J.first_present_number(v, ["p_total", "active_load"], 0.0) / F.lit(1000.0)


def station_history(history: DataFrame, day=None, software: bool = False, sort: bool = True) -> DataFrame:
    """Meter series ``station_id, seq, created_at, p_total_kw, raw_energy_kwh``
    (plus ``sw_energy_kwh`` from ``sw_calculated_energy``, ``sw_energy``, ``sw``
    when ``software``), in time order."""
    keys = ("p_total", "active_load", "energy", "hw_energy", "hw") + (("sw_calculated_energy", "sw_energy", "sw") if software else ())
    m = _meter_rows(history, day, keys)
    cols = [
        "station_id",
        "seq",
        "created_at",
        load_kw(F.col("_v")).alias("p_total_kw"),
        raw_energy_kwh(F.col("_v")).alias("raw_energy_kwh"),
    ]
    if software:
        cols.append(
            J.first_present_number(F.col("_v"), ["sw_calculated_energy", "sw_energy", "sw"], 0.0).alias("sw_energy_kwh")
        )
    out = m.select(*cols)
    return out.orderBy(*SERIES_ORDER) if sort else out


def production_history(history: DataFrame, day=None, sort: bool = True) -> DataFrame:
    """Raw meter series with stored software energy, no fallbacks or defaults."""
    m = _meter_rows(history, day, ("p_total", "energy", "sw_calculated_energy"))
    raw_wh = J.number(F.col("_v"), "energy")
    out = m.select(
        "station_id",
        "seq",
        "created_at",
        (J.number(F.col("_v"), "p_total") / F.lit(1000.0)).alias("p_total_kw"),
        raw_wh.alias("raw_energy_wh"),
        J.number(F.col("_v"), "sw_calculated_energy").alias("sw_energy_kwh"),
        (raw_wh / F.lit(1000.0)).alias("hw_energy_kwh"),
    )
    return out.orderBy(*SERIES_ORDER) if sort else out


def closing_energy(history: DataFrame, day=None) -> DataFrame:
    """Hardware reading of each station-day's last meter row (not its maximum)."""
    m = _meter_rows(history, day, ("energy", "hw_energy", "hw")).withColumn("_kwh", raw_energy_kwh(F.col("_v")))
    return m.groupBy("station_id", "event_date").agg(
        F.max_by("_kwh", F.struct("created_at", "seq")).alias("closing_kwh")
    )


def meter_sag(history: DataFrame, day=None, tolerance_kwh: float = 5.0) -> DataFrame:
    """Station-days whose stored software energy exceeds the hardware register
    by more than ``tolerance_kwh`` at the day's last meter row (one-sided)."""
    m = (
        _meter_rows(history, day, ("energy", "hw_energy", "hw", "sw_calculated_energy", "sw_energy", "sw"))
        .withColumn("_hw", raw_energy_kwh(F.col("_v")))
        .withColumn("_sw", J.first_present_number(F.col("_v"), ["sw_calculated_energy", "sw_energy", "sw"], 0.0))
    )
    last = m.groupBy("station_id", "event_date").agg(
        F.max_by(F.struct("_sw", "_hw"), F.struct("created_at", "seq")).alias("_last")
    )
    sw, hw = F.col("_last._sw"), F.col("_last._hw")
    return last.select(
        "station_id",
        "event_date",
        sw.alias("sw_kwh"),
        hw.alias("hw_kwh"),
        (sw - hw).alias("gap_kwh"),
        (sw > hw + F.lit(tolerance_kwh)).alias("flagged"),
    )


def power_source(v: Column) -> Column:
    """``GENERATOR ON`` when either generator mask is the number 1 or true."""
    on = J.is_true_or_one(v, "gen1_mask") | J.is_true_or_one(v, "gen2_mask")
    return F.when(on, F.lit("GENERATOR ON")).otherwise(F.lit("GRID UTILITY ACTIVE"))


def power_source_history(history: DataFrame, day=None) -> DataFrame:
    """Generator or grid for every meter row (of one day, or all)."""
    return _meter_rows(history, day, ("gen1_mask", "gen2_mask")).select("station_id", "seq", "created_at", power_source(F.col("_v")).alias("power_source"))


def meter_outages(history: DataFrame, min_gap_s: float = 5.0, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Every gap of at least ``min_gap_s`` seconds between consecutive meter
    rows of a station, whatever their payloads."""
    m = history.filter(is_meter(F.col("topic"))).select("station_id", "seq", "created_at")
    x = ordered_scan(m, ["station_id"], ["created_at", "seq"], by_time("created_at", bucket_s), lags=["created_at", "seq"])
    gap = seconds_between(F.col("prev_created_at"), F.col("created_at"))
    return x.filter(F.col("prev_seq").isNotNull() & (gap >= F.lit(min_gap_s))).select(
        "station_id",
        F.col("prev_seq").alias("start_seq"),
        F.col("prev_created_at").alias("start_at"),
        F.col("seq").alias("end_seq"),
        F.col("created_at").alias("end_at"),
        gap.alias("gap_s"),
    )


def meter_register_drops(history: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Meter rows whose hardware reading is below the previous reading of the
    station (register reset or meter swap).  Rows without any register key,
    whose reading would only be the default 0, are left out."""
    m = _meter_rows(history, keys=("energy", "hw_energy", "hw"))
    has_key = J.is_present(F.col("_v"), "energy") | J.is_present(F.col("_v"), "hw_energy") | J.is_present(F.col("_v"), "hw")
    m = m.withColumn("kwh", raw_energy_kwh(F.col("_v"))).filter(has_key & F.col("kwh").isNotNull())
    m = m.select("station_id", "seq", "created_at", "kwh")
    x = ordered_scan(m, ["station_id"], ["created_at", "seq"], by_time("created_at", bucket_s), lags=["kwh"])
    return x.filter(F.col("kwh") < F.col("prev_kwh")).select(
        "station_id",
        "seq",
        "created_at",
        F.col("prev_kwh").alias("previous_kwh"),
        F.col("kwh").alias("current_kwh"),
        (F.col("prev_kwh") - F.col("kwh")).alias("drop_kwh"),
    )


def hourly_load_profile(history: DataFrame) -> DataFrame:
    """Readings, mean and peak load per station and UTC hour."""
    m = _meter_rows(history, keys=("p_total", "active_load")).select("station_id", utc_hour(F.col("created_at")).alias("hour"), load_kw(F.col("_v")).alias("kw"))
    return m.groupBy("station_id", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("kw").alias("mean_kw"),
        F.max("kw").alias("max_kw"),
    )


def approx_load_quantiles_daily(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of load per station-day.  The
    quantile sketch is mergeable, so it aggregates partially before the
    shuffle; its rank error is about ``1/accuracy``."""
    m = _meter_rows(history, keys=("p_total", "active_load")).select("station_id", "event_date", load_kw(F.col("_v")).alias("kw")).filter(F.col("kw").isNotNull())
    return m.groupBy("station_id", "event_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("kw", 0.5, accuracy).alias("p50_kw"),
        F.percentile_approx("kw", 0.95, accuracy).alias("p95_kw"),
    )


def generator_runtime_daily(history: DataFrame, max_gap_s: float = 5.0, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Per station and UTC day: meter rows, rows reporting a generator, and
    seconds run on generator power.

    A gap between consecutive meter rows counts as generator time when the
    earlier row reports a generator and the gap is shorter than ``max_gap_s``
    (longer gaps are outages whose source is unknown, as for gated energy).
    A gap belongs to the later row's day.
    """
    m = _meter_rows(history, keys=("gen1_mask", "gen2_mask")).select(
        "station_id", "seq", "created_at", "event_date", (power_source(F.col("_v")) == "GENERATOR ON").alias("on_generator")
    )
    x = ordered_scan(
        m, ["station_id"], ["created_at", "seq"], by_time("created_at", bucket_s), lags=["created_at", "on_generator"]
    )
    gap = seconds_between(F.col("prev_created_at"), F.col("created_at"))
    counted = F.when(F.col("prev_on_generator") & (gap > 0) & (gap < F.lit(max_gap_s)), gap).otherwise(F.lit(0.0))
    return x.groupBy("station_id", "event_date").agg(
        F.count(F.lit(1)).alias("meter_rows"),
        F.count_if(F.col("on_generator")).alias("generator_rows"),
        F.sum(counted).alias("generator_seconds"),
    )


def phase_balance_hourly(history: DataFrame) -> DataFrame:
    """Mean current of each phase and load imbalance per station and UTC hour.

    Only rows with a number for all three currents count.  The imbalance of a
    reading is the largest distance of a current from their mean, in percent
    of that mean; without a mean above 0 there is none."""
    names = ("i1", "i2", "i3")
    amps = F.struct(*[J.number(F.col("_v"), name).alias(name) for name in names])
    m = _meter_rows(history, keys=names).select("station_id", utc_hour(F.col("created_at")).alias("hour"), F.inline(F.array(amps)))
    mean = (F.col("i1") + F.col("i2") + F.col("i3")) / F.lit(3.0)
    off = F.greatest(*[F.abs(F.col(name) - F.col("mean")) for name in names])
    m = m.dropna(subset=list(names)).withColumn("mean", mean).withColumn("imbalance", F.when(F.col("mean") > 0, off / F.col("mean") * 100.0))
    return m.groupBy("station_id", "hour").agg(
        F.count("*").alias("readings"),
        *[F.avg(name).alias(f"{name}_mean") for name in names],
        F.avg("imbalance").alias("imbalance_mean_pct"),
        F.max("imbalance").alias("imbalance_max_pct"),
    )
