"""Payload access rules and packet decoding."""

from pyspark.sql import functions as F

from swapyard.functions import json as J
from swapyard.sources.packets import decode_packets, split_decoded
from tests.conftest import packets_df


def _eval(spark, payloads, exprs):
    df = spark.createDataFrame([(p,) for p in payloads], "payload string").withColumn("v", J.parse(F.col("payload"), ("k", "a", "b")))
    return [tuple(r) for r in df.select(*exprs).collect()]


def test_number_kinds(spark):
    payloads = ['{"k":1500}', '{"k":"36000"}', '{"k":" 12.5 "}', '{"k":"x"}', '{"k":"NaN"}', '{"k":true}', '{"k":null}', "{}", '{"k":-0.5e1}']
    got = [r[0] for r in _eval(spark, payloads, [J.number(F.col("v"), "k")])]
    assert got == [1500.0, 36000.0, 12.5, None, None, None, None, None, -5.0]


def test_number_or_defaults_only_when_missing(spark):
    got = [r[0] for r in _eval(spark, ["{}", '{"k":null}', '{"k":"x"}', '{"k":2}'], [J.number_or(F.col("v"), "k", 0.0)])]
    assert got == [0.0, None, None, 2.0]


def test_first_present_stops_at_non_numeric(spark):
    expr = J.first_present_number(F.col("v"), ["a", "b"], 0.0)
    payloads = ['{"a":null,"b":"800"}', '{"a":0,"b":800}', "{}", '{"a":"x","b":800}', '{"b":null}']
    assert [r[0] for r in _eval(spark, payloads, [expr])] == [800.0, 0.0, 0.0, None, 0.0]


def test_repeated_key_keeps_last_value(spark):
    got = _eval(spark, ['{"a":null,"a":107815}'], [J.number(F.col("v"), "a")])
    assert got == [(107815.0,)]


def test_whole_number(spark):
    payloads = ['{"k":123}', '{"k":123.9}', '{"k":"123"}', '{"k":"12.9"}', '{"k":"x"}', '{"k":null}', "{}"]
    assert [r[0] for r in _eval(spark, payloads, [J.whole_number(F.col("v"), "k")])] == [123, 123, 123, None, None, None, None]


def test_mask_is_number_one_or_true(spark):
    payloads = ['{"k":1}', '{"k":1.0}', '{"k":true}', '{"k":0}', '{"k":3}', '{"k":"1"}', '{"k":null}', "{}"]
    got = [r[0] for r in _eval(spark, payloads, [J.is_true_or_one(F.col("v"), "k")])]
    assert got == [True, True, True, False, False, False, False, False]


def test_set_keys_rewrites_and_removes(spark):
    df = spark.createDataFrame([('{"a":1,"s":9,"a":2}', 0.5, None)], "payload string, x double, y double")
    out = df.select(J.set_keys(F.col("payload"), {"s": F.col("x"), "d": F.col("y")}).alias("p")).first().p
    import json

    assert json.loads(out) == {"a": 2, "s": 0.5}


def test_decode_reasons(spark):
    # Made-up packets covering each way a payload can fail to decode.
    cases = [
        (b'{"p_total":1500,"energy":2500}', None),
        (b' {"a":1} \n', None),
        (b'{"a":1', "bad_json"),
        (b"{'a':1}", "bad_json"),
        (b'{"a":1} x', "bad_json"),
        (b'{"a":1}] x', "bad_json"),
        (b'{"a":1}} x', "bad_json"),
        (b'{"a":1},"b":2}', "bad_json"),
        (b'{"a":1},{"b":2}', "bad_json"),
        (b'{"a":1},', "bad_json"),
        (b'{"a":[1,{"b":"]"}]}', None),
        (b'{"a":[1]}] x', "bad_json"),
        (b"  ", "bad_json"),
        (b"", "bad_json"),
        (None, "bad_json"),
        (b'{"a":NaN}', "bad_json"),
        (b'{"a":Infinity}', "bad_json"),
        (b'{"a":1,"a":2}', "bad_json"),
        (b"[1]", "not_object"),
        (b"null", "not_object"),
        (b"12", "not_object"),
        (b'"s"', "not_object"),
        (b"\xff\x7b", "bad_utf8"),
    ]
    df = packets_df(spark, [(i, "SMN/EDU", v) for i, (v, _) in enumerate(cases)])
    got = {r.seq: (r.reason, r.accepted, r.payload) for r in decode_packets(df).collect()}
    for i, (value, reason) in enumerate(cases):
        r, accepted, payload = got[i + 1]
        assert r == reason, (value, r)
        assert accepted == (reason is None)
        assert (payload is not None) == (reason is None)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_accepted_packets_are_checked_once(spark):
    packets = packets_df(spark, [(0, "SMN/EDU", b'{"a":1}')])
    once = _plan(decode_packets(packets).select("reason")).count("parseJson")
    assert once and _plan(split_decoded(decode_packets(packets))[0].select("payload")).count("parseJson") == once


def test_setting_keys_parses_a_payload_once(spark):
    payloads = spark.createDataFrame([('{"a":1}',)], "payload string")
    assert _plan(payloads.select(J.set_keys(F.col("payload"), {"b": F.lit(2.0)}))).count("from_json") == 1
