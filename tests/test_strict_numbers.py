"""Numbers written as text: no trailing newline, no overflow."""

from pyspark.sql import functions as F

from swapyard.functions.topics import slot_address
from swapyard.operators.heartbeat import heartbeat_reboots
from tests.conftest import history_df


def test_a_newline_after_the_digits_is_no_number(spark):
    topics = spark.createDataFrame([("SMN/DCU/1/SLOT/7",), ("SMN/DCU/1/SLOT/7\n",)], "topic string")
    assert [r.slot for r in topics.select(slot_address(F.col("topic"))[1].alias("slot")).collect()] == [7, None]
    beats = [(0, "SMN/HEARTBEAT", '{"uptime": "1800"}'), (1, "SMN/HEARTBEAT", '{"uptime": "5\\n"}'), (2, "SMN/HEARTBEAT", '{"uptime": "6"}')]
    assert [(r.previous_uptime_s, r.uptime_s) for r in heartbeat_reboots(history_df(spark, beats)).collect()] == [(1800, 6)]


def test_an_absurd_uptime_only_clears_the_boot_time(spark):
    beats = [(i, "SMN/HEARTBEAT", f'{{"uptime": "{n}000000000000000000"}}') for i, n in enumerate((9, 8))]
    assert [(r.uptime_s, r.boot_at) for r in heartbeat_reboots(history_df(spark, beats)).collect()] == [(8 * 10**18, None)]
