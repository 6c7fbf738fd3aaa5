"""Ordered scans equal a sequential pandas computation whatever the bucket
width."""

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from swapyard.operators.sequence import ordered_scan, seq_bucket_of

ROWS = st.lists(
    st.tuples(st.integers(0, 90), st.integers(0, 10_000), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1,
    max_size=120,
)


def _expected(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, g in pdf.sort_values(["k", "pos", "seq"]).groupby("k", sort=False):
        g = g.copy()
        g["prev_v"] = g["v"].shift(1)
        g["total"] = g["v"].fillna(0).cumsum()
        g["high"] = g["pos"].cummax().shift(1)
        g["last_v"] = g["v"].ffill()
        out.append(g)
    return pd.concat(out)


def _check(spark, rows, bucket):
    data = [(f"k{k % 70}", i, pos, v) for i, (k, pos, v) in enumerate(rows)]
    pdf = pd.DataFrame(data, columns=["k", "seq", "pos", "v"]).astype({"v": "float64"})
    df = spark.createDataFrame(data, "k string, seq long, pos long, v long")
    got = ordered_scan(
        df,
        ["k"],
        ["pos", "seq"],
        bucket,
        lags=["v"],
        running_sums={"total": F.col("v")},
        running_max_before={"high": F.col("pos")},
        carry_forward={"last_v": F.col("v")},
    ).toPandas().set_index("seq").sort_index()
    want = _expected(pdf).set_index("seq").sort_index()
    for col in ("prev_v", "total", "high", "last_v"):
        a = got[col].astype("float64").to_numpy()
        b = want[col].astype("float64").to_numpy()
        assert np.array_equal(np.isnan(a), np.isnan(b)), col
        assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)]), col


FAST = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(rows=ROWS, width=st.sampled_from([1, 7, 1000, 100_000]))
def test_fixed_buckets(spark, rows, width):
    _check(spark, rows, seq_bucket_of("pos", width))


def test_one_very_early_row_leaves_a_busy_key_split(spark):
    rows = [(0, 0, 1)] + [(0, 1_000_000 + i, i % 7) for i in range(200)]
    _check(spark, rows, seq_bucket_of("pos", 50))
    crowded = spark.createDataFrame(rows, "k long, pos long, v long").groupBy(seq_bucket_of("pos", 50)).count()
    assert crowded.agg({"count": "max"}).first()[0] == 50
