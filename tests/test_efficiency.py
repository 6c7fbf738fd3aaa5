"""The efficiency model beats the fleet mean on held-out readings."""

import datetime as dt
import random

from pyspark.sql import functions as F

from swapyard.operators.efficiency import apply_efficiency_model, fit_efficiency_model, slot_efficiency_model
from tests.test_packs_and_health import SA_DDL


def _readings(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(4000):
        station = f"S{rnd.randrange(4)}"
        rack, slot = rnd.randrange(1, 3), rnd.randrange(1, 13)
        eff = 80 + 1.5 * slot + (3 if station == "S1" else 0) + rnd.gauss(0, 1)
        if i % 50 == 0:
            eff = float("nan") if i % 100 == 0 else None
        rows.append((station, i, t0 + dt.timedelta(seconds=i), rack, slot, f"P{i % 40}", 50.0, 95.0, 48.0, 1.0, eff))
    return spark.createDataFrame(rows, SA_DDL)


def test_held_out_error_below_fleet_mean(spark):
    df = _readings(spark).filter(F.col("instantaneous_slot_efficiency").isNotNull() & ~F.isnan("instantaneous_slot_efficiency"))
    train, test = df.filter(F.col("seq") % 5 != 0), df.filter(F.col("seq") % 5 == 0)
    model = fit_efficiency_model(train)
    scored = apply_efficiency_model(test, model)
    fleet = train.agg(F.avg("instantaneous_slot_efficiency")).first()[0]
    err = scored.agg(
        F.avg(F.abs(F.col("predicted_efficiency") - F.col("instantaneous_slot_efficiency"))).alias("model"),
        F.avg(F.abs(F.lit(fleet) - F.col("instantaneous_slot_efficiency"))).alias("fleet"),
    ).first()
    assert err.model < 0.5 * err.fleet


def test_fills_only_missing_values(spark):
    out = slot_efficiency_model(_readings(spark))
    assert out.count() == 4000
    bad = out.filter(F.col("filled") & F.col("filled_efficiency").isNull()).count()
    kept = out.filter(~F.col("filled") & (F.col("filled_efficiency") != F.col("instantaneous_slot_efficiency"))).count()
    assert bad == 0 and kept == 0
    assert out.filter("filled").count() == 80
