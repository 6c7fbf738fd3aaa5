"""Software energy: integrating meter power over each station's history.

Three definitions exist and give different numbers:

* **gated** (the logger's): a left Riemann sum of power that adds
  ``P0 * dt`` only when the gap to the previous usable sample is strictly
  between 0 and ``max_gap_s`` seconds; longer gaps are outages and add nothing;
* **ungated** (the older logger): the same sum with no gap limit, so the last
  power is held across outages;
* **uptime** (the second dashboard's ingest): current power times the latest
  heartbeat uptime, not cumulative.

Power is ``p_total`` in W; a missing key is 0 W, no fallback key is read.  A
row whose ``p_total`` is JSON null or not a number is *unusable*: it adds
nothing and does not move the integration state.

Sums are kept in W x microseconds (exact for whole watts) and converted to
kWh once, so results do not depend on how rows are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapyard.functions import json as J
from swapyard.functions.numeric import round_half_up
from swapyard.functions.time import MICROS_PER_SECOND
from swapyard.functions.topics import is_heartbeat, is_meter
from swapyard.operators.sequence import (
    DEFAULT_BUCKET_S,
    by_seq,
    by_time,
    ordered_scan,
    time_bucket_of,
)

WUS_PER_KWH = 3.6e12  # W x microseconds in one kWh
DEFAULT_MAX_GAP_S = 5

_B = "_ebucket"


def meter_readings(history: DataFrame, ts: str = "created_at") -> DataFrame:
    """Meter rows (topic exactly ``SMN/EDU``) with the fields the energy
    operators read: ``power_w`` (0 when missing, NULL when unusable) and
    ``energy_wh`` (0 when missing, NULL when null or non-numeric)."""
    v = J.parse(F.col("payload"), ("p_total", "energy"))
    return (
        history.filter(is_meter(F.col("topic")))
        .withColumn("_v", v)
        .withColumn("power_w", J.number_or(F.col("_v"), "p_total", 0.0))
        .withColumn("energy_wh", J.number_or(F.col("_v"), "energy", 0.0))
        .drop("_v")
    )


def integrate_power(
    meter: DataFrame,
    max_gap_s: float | None = DEFAULT_MAX_GAP_S,
    ts: str = "created_at",
    keys: tuple[str, ...] = ("station_id",),
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Running integral of ``power_w`` per station in ``(ts, seq)`` order.

    Adds, for usable rows (``power_w`` not NULL): ``dt_us`` (microseconds since
    the previous usable row, NULL for the first), ``inc_wus`` (the energy this
    row adds, in W x us) and ``total_kwh`` (the unrounded running total).
    Unusable rows keep NULL in all three.  With ``max_gap_s=None`` no gap limit
    applies.

    The scan runs inside time buckets of each station (see
    ``swapyard.operators.sequence``); what crosses a bucket boundary is the
    last usable sample and the total so far, carried by a per-bucket summary.
    """
    keys = list(keys)
    part = keys + [_B]
    max_gap_us = None if max_gap_s is None else int(round(max_gap_s * MICROS_PER_SECOND))

    def step(p0: Column, dt: Column) -> Column:
        ok = dt > 0 if max_gap_us is None else (dt > 0) & (dt < F.lit(max_gap_us))
        return F.when(ok, p0 * dt.cast("double")).otherwise(F.lit(0.0))

    usable = F.col("power_w").isNotNull()
    t_us = F.unix_micros(F.col(ts))
    # Keys are never NULL; saying so up front keeps both uses of ``d`` below
    # identical, so the summary reuses the data's shuffle instead of reading
    # and parsing the input a second time.
    base = meter.filter(F.col("station_id").isNotNull() & F.col(ts).isNotNull())
    d = base.withColumn("_t", t_us).withColumn(_B, time_bucket_of(ts, bucket_s)).repartition(*[F.col(c) for c in part])
    w = Window.partitionBy(*part).orderBy(F.col(ts), F.col("seq"))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sample = F.when(usable, F.struct(F.col("_t").alias("t"), F.col("power_w").alias("p")))
    x = d.withColumn("_prev", F.last(sample, ignorenulls=True).over(before))
    x = x.withColumn("_ldt", F.col("_t") - F.col("_prev.t"))
    x = x.withColumn(
        "_linc", F.when(usable, F.when(F.col("_prev").isNull(), F.lit(0.0)).otherwise(step(F.col("_prev.p"), F.col("_ldt"))))
    )
    x = x.withColumn("_lsum", F.sum("_linc").over(upto))

    rank = F.when(usable, F.struct(F.col(ts), F.col("seq")))
    summary = x.groupBy(*part).agg(
        F.min_by(sample, rank).alias("_first"),
        F.max_by(sample, rank).alias("_last"),
        F.sum("_linc").alias("_sub"),
    )
    wb = Window.partitionBy(*keys).orderBy(_B)
    earlier = wb.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry", F.last("_last", ignorenulls=True).over(earlier))
    summary = summary.withColumn("_bdt", F.col("_first.t") - F.col("_carry.t"))
    summary = summary.withColumn(
        "_binc", F.when(F.col("_carry").isNotNull() & F.col("_first").isNotNull(), step(F.col("_carry.p"), F.col("_bdt"))).otherwise(F.lit(0.0))
    )
    summary = summary.withColumn("_btot", F.coalesce(F.col("_sub"), F.lit(0.0)) + F.col("_binc"))
    summary = summary.withColumn(
        "_offset", F.coalesce(F.sum("_btot").over(earlier), F.lit(0.0)) + F.col("_binc")
    ).select(*part, "_bdt", "_binc", "_offset")

    x = x.join(summary, part, "left")
    first_in_bucket = usable & F.col("_prev").isNull()
    return (
        x.withColumn("dt_us", F.when(usable, F.when(first_in_bucket, F.col("_bdt")).otherwise(F.col("_ldt"))))
        .withColumn("inc_wus", F.when(usable, F.when(first_in_bucket, F.col("_binc")).otherwise(F.col("_linc"))))
        .withColumn("total_kwh", F.when(usable, (F.col("_offset") + F.col("_lsum")) / F.lit(WUS_PER_KWH)))
        .drop("_t", _B, "_width", "_prev", "_ldt", "_linc", "_lsum", "_bdt", "_binc", "_offset")
    )


def energy_fields(integrated: DataFrame) -> DataFrame:
    """``sw_kwh`` (running total rounded half up to 4 places) and
    ``energy_difference`` (unrounded total minus ``energy``/1000, rounded)."""
    return integrated.withColumn("sw_kwh", round_half_up(F.col("total_kwh"), 4)).withColumn(
        "energy_difference",
        round_half_up(F.col("total_kwh") - F.col("energy_wh") / F.lit(1000.0), 4),
    )


def gated_energy(history: DataFrame, max_gap_s: float = DEFAULT_MAX_GAP_S, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Gap-gated software energy of every meter row over each station's whole
    history: ``station_id, seq, created_at, sw_kwh, energy_difference``."""
    out = energy_fields(integrate_power(meter_readings(history), max_gap_s, bucket_s=bucket_s))
    return out.select("station_id", "seq", "created_at", "sw_kwh", "energy_difference")


def ungated_energy(history: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Software energy with no gap limit: ``station_id, seq, created_at, sw_kwh``."""
    out = integrate_power(meter_readings(history), None, bucket_s=bucket_s)
    return out.select("station_id", "seq", "created_at", round_half_up(F.col("total_kwh"), 4).alias("sw_kwh"))


def station_energy_totals(
    history: DataFrame, max_gap_s: float = DEFAULT_MAX_GAP_S, bucket_s: int = DEFAULT_BUCKET_S
) -> DataFrame:
    """Whole-history gated total per station with row and interval counts."""
    x = integrate_power(meter_readings(history), max_gap_s, bucket_s=bucket_s)
    gap_us = int(round(max_gap_s * MICROS_PER_SECOND))
    usable = F.col("power_w").isNotNull()
    return x.groupBy("station_id").agg(
        round_half_up(F.max_by("total_kwh", F.when(usable, F.struct("created_at", "seq"))), 4).alias("total_kwh"),
        F.count(F.lit(1)).alias("meter_rows"),
        F.count_if(usable).alias("usable_rows"),
        F.count_if((F.col("dt_us") > 0) & (F.col("dt_us") < gap_us)).alias("gated_intervals"),
        F.count_if(F.col("dt_us") >= gap_us).alias("outage_intervals"),
    )


def raw_energy_kwh(v: Column) -> Column:
    """Hardware register in kWh by the first dashboard's rule: the first of
    ``energy``, ``hw_energy``, ``hw`` that is present and not null, else 0."""
    return J.first_present_number(v, ["energy", "hw_energy", "hw"], 0.0) / F.lit(1000.0)


def daily_energy_balance(
    history: DataFrame, max_gap_s: float = DEFAULT_MAX_GAP_S, bucket_s: int = DEFAULT_BUCKET_S
) -> DataFrame:
    """Per station and UTC day: gated energy added that day, its closing total,
    the hardware register's opening, closing and change, and the stored
    software figure on the day's last meter row."""
    v = J.parse(F.col("payload"), ("p_total", "energy", "hw_energy", "hw", "sw_calculated_energy"))
    meter = (
        history.filter(is_meter(F.col("topic")))
        .withColumn("_v", v)
        .withColumn("power_w", J.number_or(F.col("_v"), "p_total", 0.0))
        .withColumn("hw_kwh", raw_energy_kwh(F.col("_v")))
        .withColumn("stored_sw", J.number(F.col("_v"), "sw_calculated_energy"))
        .drop("_v")
    )
    x = integrate_power(meter, max_gap_s, bucket_s=bucket_s)
    rank = F.struct("created_at", "seq")
    usable_rank = F.when(F.col("power_w").isNotNull(), rank)
    return x.groupBy("station_id", "event_date").agg(
        round_half_up(F.sum("inc_wus") / F.lit(WUS_PER_KWH), 4).alias("sw_added_kwh"),
        round_half_up(F.max_by("total_kwh", usable_rank), 4).alias("sw_close_kwh"),
        F.min_by("hw_kwh", rank).alias("hw_open_kwh"),
        F.max_by("hw_kwh", rank).alias("hw_close_kwh"),
        (F.max_by("hw_kwh", rank) - F.min_by("hw_kwh", rank)).alias("hw_added_kwh"),
        F.max_by("stored_sw", rank).alias("stored_sw_close_kwh"),
    )


def energy_drift_alerts(
    history: DataFrame, tolerance_kwh: float = 5.0, max_gap_s: float = DEFAULT_MAX_GAP_S, bucket_s: int = DEFAULT_BUCKET_S
) -> DataFrame:
    """Station-days on which the gated software energy and the change of the
    hardware register differ by more than ``tolerance_kwh``.  Rows without a
    register reading do not count as 0; a day without any is no alert."""
    keys = ("energy", "hw_energy", "hw")
    read = J.is_present(F.col("_v"), keys[0]) | J.is_present(F.col("_v"), keys[1]) | J.is_present(F.col("_v"), keys[2])
    meter = (
        history.filter(is_meter(F.col("topic")))
        .withColumn("_v", J.parse(F.col("payload"), ("p_total", *keys)))
        .withColumn("power_w", J.number_or(F.col("_v"), "p_total", 0.0))
        .withColumn("hw_kwh", F.when(read, raw_energy_kwh(F.col("_v"))))
        .drop("_v")
    )
    rank = F.when(F.col("hw_kwh").isNotNull(), F.struct("created_at", "seq"))
    days = integrate_power(meter, max_gap_s, bucket_s=bucket_s).groupBy("station_id", "event_date").agg(
        F.coalesce(F.sum("inc_wus") / F.lit(WUS_PER_KWH), F.lit(0.0)).alias("sw_added_kwh"),
        (F.max_by("hw_kwh", rank) - F.min_by("hw_kwh", rank)).alias("hw_added_kwh"),
    )
    drift = days.withColumn("drift_kwh", F.col("sw_added_kwh") - F.col("hw_added_kwh"))
    return drift.filter(round_half_up(F.abs(F.col("drift_kwh")), 4) > F.lit(tolerance_kwh))


def stored_energy_audit(
    history: DataFrame, max_gap_s: float = DEFAULT_MAX_GAP_S, bucket_s: int = DEFAULT_BUCKET_S, tolerance: float = 1e-4
) -> DataFrame:
    """Stored ``sw_calculated_energy`` against the recomputed gated value, per
    station and day: rows, rows with a stored value, rows agreeing within
    ``tolerance`` and the largest absolute difference."""
    v = J.parse(F.col("payload"), ("p_total", "sw_calculated_energy"))
    meter = (
        history.filter(is_meter(F.col("topic")))
        .withColumn("_v", v)
        .withColumn("power_w", J.number_or(F.col("_v"), "p_total", 0.0))
        .withColumn("energy_wh", F.lit(0.0))
        .withColumn("stored", J.number(F.col("_v"), "sw_calculated_energy"))
        .drop("_v")
    )
    x = energy_fields(integrate_power(meter, max_gap_s, bucket_s=bucket_s))
    diff = F.abs(F.col("stored") - F.col("sw_kwh"))
    return x.groupBy("station_id", "event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("stored").alias("with_stored"),
        F.count_if(diff <= F.lit(tolerance + 1e-9)).alias("matching"),
        F.max(diff).alias("max_abs_diff"),
    )


def uptime_state(history: DataFrame) -> DataFrame:
    """Meter and heartbeat rows with the fields of the uptime model:
    ``power_w`` on meter rows, ``set_uptime`` on heartbeats (0 when the key is
    missing, the whole number when valid, NULL when the heartbeat leaves the
    state unchanged)."""
    v = J.parse(F.col("payload"), ("p_total", "uptime"))
    topic = F.col("topic")
    return (
        history.filter(is_meter(topic) | is_heartbeat(topic))
        .withColumn("_v", v)
        .withColumn("_meter", is_meter(topic))
        .withColumn("power_w", F.when(F.col("_meter"), J.number_or(F.col("_v"), "p_total", 0.0)))
        .withColumn(
            "set_uptime",
            F.when(
                ~F.col("_meter"),
                F.when(J.is_missing(F.col("_v"), "uptime"), F.lit(0).cast("bigint")).otherwise(
                    J.whole_number(F.col("_v"), "uptime")
                ),
            ),
        )
        .drop("_v")
    )


def uptime_energy(
    history: DataFrame, ts: str = "created_at", bucket_s: int = DEFAULT_BUCKET_S, landing_order: bool = False
) -> DataFrame:
    """Per meter row: the uptime in force (latest heartbeat before it, 0 at
    first) and ``kwh = round4(p_total/1000 * uptime/3600)``.  Not cumulative.

    Rows are taken in ``(ts, seq)`` order, or in ``seq`` (arrival) order with
    ``landing_order``, as a stream sees them."""
    rows = uptime_state(history)
    if landing_order:
        order, bucket = ["seq"], by_seq()
    else:
        order, bucket = [ts, "seq"], by_time(ts, bucket_s)
    x = ordered_scan(rows, ["station_id"], order, bucket, carry_forward={"uptime_in_force": F.col("set_uptime")})
    uptime = F.coalesce(F.col("uptime_in_force"), F.lit(0).cast("bigint"))
    kwh = F.col("power_w") / F.lit(1000.0) * (uptime.cast("double") / F.lit(3600.0))
    return x.filter(F.col("_meter")).select(
        "station_id",
        "seq",
        ts,
        uptime.alias("uptime_s"),
        round_half_up(kwh, 4).alias("kwh"),
    )


def gated_energy_in_landing_order(
    meter_packets: DataFrame, max_gap_s: float = DEFAULT_MAX_GAP_S, bucket_s: int = DEFAULT_BUCKET_S
) -> DataFrame:
    """Gated energy as a stream computes it, over a batch of accepted meter
    packets (one row per packet, with ``payload``).

    In landing (``seq``) order a packet is *late* when its receipt time is
    below the newest receipt time of the station's earlier meter packets;
    late packets get NULL results and do not move the state.  The other
    packets arrive in receipt-time order, so integrating them by
    ``(received_at, seq)`` follows landing order.  Output:
    ``station_id, seq, received_at, late, sw_kwh, energy_difference``.
    """
    flagged = ordered_scan(
        meter_packets, ["station_id"], ["seq"], by_seq(), running_max_before={"_high": F.col("received_at")}
    ).withColumn("late", F.coalesce(F.col("received_at") < F.col("_high"), F.lit(False)))
    v = J.parse(F.col("payload"), ("p_total", "energy"))
    rows = (
        flagged.withColumn("_v", v)
        .withColumn("power_w", F.when(~F.col("late"), J.number_or(F.col("_v"), "p_total", 0.0)))
        .withColumn("energy_wh", J.number_or(F.col("_v"), "energy", 0.0))
        .drop("_v", "_high")
    )
    out = energy_fields(integrate_power(rows, max_gap_s, ts="received_at", bucket_s=bucket_s))
    return out.select("station_id", "seq", "received_at", "late", "sw_kwh", "energy_difference")
