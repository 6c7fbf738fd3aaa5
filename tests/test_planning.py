"""Load forecast, register consumption and payload keys."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from swapyard.operators.consumption import hourly_consumption
from swapyard.operators.forecast import hourly_load, station_load_forecast
from swapyard.operators.payload_keys import payload_key_history
from swapyard.sources.packets import decode_packets, read_packets
from swapyard.sources.tables import read_table
from tests.conftest import T0, data_dir, history_df, packets_df

WEEK = dt.timedelta(hours=168)


def test_forecast_of_a_held_out_week_beats_simpler_ones(spark):
    hourly = hourly_load(read_table(spark, data_dir("sf0.1"), "telemetry_history")).cache()
    newest = F.lit(hourly.agg(F.max("hour")).first()[0])
    past, held_out = hourly.where(F.col("hour") <= newest - F.lit(WEEK)), hourly.where(F.col("hour") > newest - F.lit(WEEK))
    forecast = station_load_forecast(past)
    assert forecast.count() == 168 * past.select("station_id").distinct().count()
    mean = past.groupBy("station_id").agg(F.avg("kw").alias("mean"))
    last_week = past.select("station_id", (F.col("hour") + F.lit(WEEK)).alias("hour"), F.col("kw").alias("last_week"))
    both = held_out.join(forecast, ["station_id", "hour"]).join(mean, "station_id").join(last_week, ["station_id", "hour"], "left")
    error = lambda guess: F.avg(F.abs(F.col("kw") - guess))
    ours, by_mean, by_week = both.agg(error(F.col("load_kw")), error(F.col("mean")), error(F.coalesce("last_week", "mean"))).first()
    assert ours < 0.6 * by_mean and ours < 0.6 * by_week


def test_forecast_of_few_and_of_no_hours(spark):
    one = history_df(spark, [(0, "SMN/EDU", '{"p_total": 2000}'), (1, "SMN/EDU", '{"p_total": "x"}')])
    forecast = station_load_forecast(hourly_load(one), 3).collect()
    assert [r.load_kw for r in forecast] == [2.0] * 3
    assert station_load_forecast(hourly_load(one.limit(0))).collect() == []


def plain_consumption(readings):
    """Every second's share, added up hour by hour; times are whole seconds."""
    out, counts = defaultdict(lambda: [0.0, 0.0]), defaultdict(int)
    for i, (at, kwh) in enumerate(readings):
        counts[at // 3600] += 1
        out[at // 3600]
        if not i:
            continue
        start, before = readings[i - 1]
        change = 0.0 if kwh < before and kwh < before / 2 else kwh - before
        for second in range(start, at) if at > start else [at]:
            part = change / max(1, at - start)
            out[second // 3600][0] += part
            out[second // 3600][1] += part if at - start >= 5 else 0
    return {hour: (kwh, estimated, counts[hour]) for hour, (kwh, estimated) in out.items()}


def test_consumption_spreads_over_outages(spark):
    some, at, kwh, rows, readings = random.Random(4), 0, 5000.0, [], []
    for i in range(120):
        at += some.choice([0, 1, 3, 5, 60, 3000, 11_000])
        kwh = max(0.0, kwh + some.choice([0, 1, 250, -100]) if i % 40 else 100.0)
        rows.append((at, "SMN/EDU", json.dumps({some.choice(["energy", "hw"]): kwh * 1000})))
        readings.append((at, kwh))
        rows.append((at, "SMN/EDU", some.choice(['{"energy": "x"}', "{}", '{"hw": null}'])))
    found = hourly_consumption(history_df(spark, rows)).collect()
    start = int(T0.timestamp())
    expected = plain_consumption([(start + at, kwh) for at, kwh in readings])
    got = {int(r.hour.timestamp()) // 3600: (r.kwh, r.estimated_kwh, r.readings) for r in found}
    assert got.keys() == expected.keys()
    for hour, values in expected.items():
        assert got[hour] == pytest.approx(values, abs=1e-6)


def test_payload_keys_of_archive_and_landed_packets(spark):
    names = {int: "number", float: "number", str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    archived = history_df(spark, [(0, "SMN/EDU", '{"a": 1, "\\u0041": 1e0, "": {"b": 2}}'), (1, "SMN/EDU", '{ "a": "1", "A": 1.5}'), (2, "SMN/LOG", "{}")])
    landed = packets_df(spark, [(9, "SMN/EDU", b'{"z": 1}')] * 3 + [(3, "SMN/HEARTBEAT", b'{"a": null, "t": true, "l": [1]}'), (4, "SMN/EDU", b'{"a": 7}'), (5, "SMN/EDU", b'{"a"')])
    accepted = decode_packets(landed.unionByName(landed)).where("accepted")
    got = {(r.kind, r.key, r.type): r.payloads for r in payload_key_history(archived, accepted).collect()}
    assert got == {
        ("meter", "a", "number"): 2, ("meter", "A", "number"): 2, ("meter", "", "object"): 1, ("meter", "a", "string"): 1,
        ("heartbeat", "a", "null"): 1, ("heartbeat", "t", "boolean"): 1, ("heartbeat", "l", "array"): 1,
    }
    history = read_table(spark, data_dir("sf0.001"), "telemetry_history")
    packets = decode_packets(read_packets(spark, os.path.join(data_dir("sf0.001"), "packets.parquet"))).where("accepted")
    expected = defaultdict(int)
    for payload in [r.payload for r in history.select("payload").collect() + packets.select("payload").collect()]:
        for key, value in json.loads(payload).items():
            expected[key, names[type(value)]] += 1
    found = payload_key_history(history, packets).groupBy("key", "type").agg(F.sum("payloads").alias("n")).collect()
    assert {(r.key, r.type): r.n for r in found} == dict(expected)
