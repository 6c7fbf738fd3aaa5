"""Properties of the energy and ingest operators on the test tables and on
generated histories."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from swapyard.operators import energy
from swapyard.operators.health import ingest_health
from swapyard.sources import schemas
from swapyard.sources.tables import read_table
from tests.conftest import data_dir

FAST = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_stations_are_independent(spark):
    h = read_table(spark, data_dir("sf0.01"), "telemetry_history")
    fleet = {(r.station_id, r.seq): r.sw_kwh for r in energy.gated_energy(h).collect()}
    one = h.select("station_id").distinct().orderBy("station_id").first().station_id
    alone = {(r.station_id, r.seq): r.sw_kwh for r in energy.gated_energy(h.filter(F.col("station_id") == one)).collect()}
    assert alone and all(fleet[k] == v for k, v in alone.items())


@FAST
@given(
    steps=st.lists(
        st.tuples(st.integers(0, 8_000_000), st.one_of(st.none(), st.floats(0, 200_000, allow_nan=False))),
        min_size=1,
        max_size=60,
    )
)
def test_energy_never_falls_with_non_negative_power(spark, steps):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows, t = [], 0
    for i, (gap_us, p) in enumerate(steps):
        t += gap_us
        ts = base + dt.timedelta(microseconds=t)
        payload = "{}" if p is None else '{"p_total":%r}' % p
        rows.append(("S", i, ts, "SMN/EDU", payload, ts.date()))
    h = spark.createDataFrame(rows, schemas.HISTORY)
    totals = [r.total_kwh for r in energy.integrate_power(energy.meter_readings(h)).orderBy("created_at", "seq").collect()]
    assert all(b >= a for a, b in zip(totals, totals[1:]))


def test_accepted_plus_rejected_is_received_inside_the_subscription(spark):
    p = read_table(spark, data_dir("odd"), "packets")
    inside = p.filter((F.col("topic") == "SMN") | F.col("topic").startswith("SMN/")).dropDuplicates(["station_id", "seq"])
    want = {r.station_id: r["count"] for r in inside.groupBy("station_id").count().collect()}
    empty = spark.createDataFrame([], schemas.HISTORY)
    got = {r.station_id: r.accepted + r.rejected for r in ingest_health(p, empty).collect() if r.station_id in want}
    assert got == want
