"""Decoding every landed packet agrees with a strict Python JSON reader."""

import json
import os

import pyarrow.parquet as pq
import pytest

from swapyard.plans import jobs
from tests.conftest import data_dir


def _reject_constant(name):
    raise ValueError(name)


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def python_reason(value):
    if value is None or len(value) == 0:
        return "bad_json"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8"
    try:
        doc = json.loads(text, parse_constant=_reject_constant, object_pairs_hook=_no_repeats)
    except ValueError:
        return "bad_json"
    return None if isinstance(doc, dict) else "not_object"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_python_reader(spark, scale):
    table = pq.read_table(os.path.join(data_dir(scale), "packets.parquet")).to_pylist()
    want = {}
    for r in table:
        if r["topic"] == "SMN" or r["topic"].startswith("SMN/"):
            want[(r["station_id"], r["seq"])] = python_reason(r["value"])
    got = {(r.station_id, r.seq): r.reason for r in jobs.decode_packets(spark, data_dir(scale)).collect()}
    assert got.keys() == want.keys()
    diff = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diff, diff[:10]


def test_decode_matches_python_reader_on_mutated_payloads(spark):
    """Made-up payloads: valid JSON texts with random insertions, deletions
    and trailing pieces (tokens, quotes, brackets, escapes, stray bytes)."""
    import random

    from pyspark.sql import functions as F

    from swapyard.sources.packets import rejection_reason

    rnd = random.Random(11)
    base = ['{"p_total":36000,"energy":12.5}', '{"a":[1,2,{"b":null}],"c":"x\\u00e9"}', "{}", '{"uptime":"123"}', "[1,2]", '"s"', "12", "true", "null"]
    pieces = [" ", "\n", "}", "]", ",", ":", '"', "'", "NaN", "Infinity", "-", "1e400", "01", "\\u0000", "\x00", "{", "[", '"a":1', ',"a":2', "x", "\\ud800", "é", "﻿", "1.", ".5", "tru"]
    samples = []
    for _ in range(1500):
        s = rnd.choice(base)
        for _ in range(rnd.randrange(0, 3)):
            i = rnd.randrange(0, len(s) + 1)
            op = rnd.random()
            if op < 0.6:
                s = s[:i] + rnd.choice(pieces) + s[i:]
            elif op < 0.9 and s:
                s = s[:i] + s[i + rnd.randrange(1, 3):]
            else:
                s = s + rnd.choice(pieces)
        raw = s.encode("utf-8", "surrogatepass")
        samples.append(raw + b"\xff" if rnd.random() < 0.02 else raw)
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(samples)], "i long, value binary")
    got = {r.i: r.reason for r in df.select("i", rejection_reason(F.col("value")).alias("reason")).collect()}
    diff = [(samples[i], got[i], python_reason(samples[i])) for i in range(len(samples)) if got[i] != python_reason(samples[i])]
    assert not diff, diff[:10]
