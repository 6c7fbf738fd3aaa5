"""What happens at a slot position over time: battery swaps and faults.

A position is a station, rack and slot, parsed from any slot topic, on the
station's grid or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapyard.functions import json as J
from swapyard.operators.sequence import DEFAULT_BUCKET_S, by_time, ordered_scan
from swapyard.operators.slots import slot_rows

POSITION = ["station_id", "dcu_id", "slot_id"]
ORDER = ["created_at", "seq"]


def position_readings(history: DataFrame) -> DataFrame:
    """Slot readings with a parsed position: ``pack`` (id trimmed and
    upper-cased, NULL for placeholders), ``soc`` and ``status`` (text only)."""
    v = F.col("_v")
    pack = F.upper(F.trim(J.string(v, "bms_id")))
    rows = slot_rows(history).filter(F.col("dcu_id").isNotNull() & F.col("slot_id").isNotNull())
    rows = rows.withColumn("_v", J.parse(F.col("payload"), ("bms_id", "soc", "status")))
    read = F.struct(
        F.when(~pack.isin("", "UNKNOWN"), pack).alias("pack"), J.number(v, "soc").alias("soc"), J.string(v, "status").alias("status")
    )
    # Through an array, so that later filters do not parse the payload again.
    return rows.select(*POSITION, *ORDER, F.inline(F.array(read)))


def battery_swaps(history: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Every reading whose pack differs from the one read before it at the
    same position.  Readings without a pack are skipped, so a pack that comes
    back with no other in between is no swap."""
    rows = position_readings(history).filter(F.col("pack").isNotNull()).drop("status")
    x = ordered_scan(rows, POSITION, ORDER, by_time("created_at", bucket_s), lags=["pack", "created_at", "soc"])
    return x.filter(F.col("prev_pack") != F.col("pack")).select(
        *POSITION,
        F.col("seq").alias("inserted_seq"),
        F.col("prev_pack").alias("removed_id"),
        F.col("prev_created_at").alias("removed_at"),
        F.col("prev_soc").alias("removed_soc"),
        F.col("pack").alias("inserted_id"),
        F.col("created_at").alias("inserted_at"),
        F.col("soc").alias("inserted_soc"),
    )


def slot_fault_episodes(history: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Maximal runs of consecutive fault readings at a position, with the
    fault texts and packs read during the run.

    An episode is numbered by the sound readings before it.  The sound
    reading that ends it is counted to the same number, so one grouping gives
    the run and its end; ``ended_at`` is NULL while the fault lasts.
    """
    rows = position_readings(history).drop("soc").withColumn("fault", F.coalesce(F.col("status").contains("FAULT"), F.lit(False)))
    sound = (~F.col("fault")).cast("int")
    x = ordered_scan(rows, POSITION, ORDER, by_time("created_at", bucket_s), running_sums={"run": sound})
    fault, at = F.col("fault"), F.col("created_at")
    runs = x.withColumn("run", F.col("run") - sound).groupBy(*POSITION, "run").agg(
        F.min_by("seq", F.when(fault, F.struct(*ORDER))).alias("start_seq"),
        F.min(F.when(fault, at)).alias("started_at"),
        F.max(F.when(fault, at)).alias("last_fault_at"),
        F.max(F.when(~fault, at)).alias("ended_at"),
        F.count_if(fault).alias("readings"),
        F.sort_array(F.collect_set(F.when(fault, F.col("status")))).alias("faults"),
        F.sort_array(F.collect_set(F.when(fault, F.col("pack")))).alias("packs"),
    )
    return runs.filter(F.col("readings") > 0).drop("run")
