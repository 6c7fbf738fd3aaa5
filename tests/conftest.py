"""Shared fixtures.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# Python workers started by Spark import the package from the repository.
REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join([REPO] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])

HISTORY_DDL = "station_id string, seq bigint, created_at timestamp, topic string, payload string, event_date date"
PACKETS_DDL = "station_id string, seq bigint, received_at timestamp, topic string, value binary"
T0 = dt.datetime(2024, 1, 1, 23, 59, 50, tzinfo=dt.timezone.utc)


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="swapyard-test-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("swapyard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


def history_df(spark, rows, station="S"):
    """History rows from ``(seconds after T0, topic, payload)`` triples, with
    ``seq`` in list order."""
    data = []
    for i, (secs, topic, payload) in enumerate(rows):
        ts = T0 + dt.timedelta(seconds=secs)
        data.append((station, i + 1, ts, topic, payload, ts.date()))
    return spark.createDataFrame(data, HISTORY_DDL)


def packets_df(spark, rows, station="S"):
    """Packets from ``(seconds after T0, topic, bytes or None)``, ``seq`` in
    list order."""
    data = []
    for i, (secs, topic, value) in enumerate(rows):
        data.append((station, i + 1, T0 + dt.timedelta(seconds=secs), topic, None if value is None else bytearray(value)))
    return spark.createDataFrame(data, PACKETS_DDL)
