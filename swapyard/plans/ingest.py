"""Batch ingest into the history table and in-place recomputation.

The history table is Parquet partitioned by ``event_date`` (the UTC day of
``created_at``).  Writers replace only the day partitions they produce
(dynamic partition overwrite), so a replay or a recomputation never touches
other days.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapyard.functions import json as J
from swapyard.functions.time import utc_date
from swapyard.functions.topics import is_meter
from swapyard.operators.delivery import second_copies
from swapyard.operators.energy import (
    DEFAULT_BUCKET_S,
    DEFAULT_MAX_GAP_S,
    energy_fields,
    integrate_power,
    meter_readings,
)
from swapyard.sources.packets import decode_packets, quarantine_rows, split_decoded
from swapyard.sources.tables import read_history

HISTORY_COLUMNS = ("station_id", "seq", "created_at", "topic", "payload", "event_date")
ENERGY_KEYS = ("sw_calculated_energy", "energy_difference")


def history_rows(accepted: DataFrame) -> DataFrame:
    """History rows of accepted packets: ``created_at`` is the receipt time,
    so a replay reproduces the same energy."""
    return accepted.select(
        "station_id",
        "seq",
        F.col("received_at").alias("created_at"),
        "topic",
        "payload",
        utc_date(F.col("received_at")).alias("event_date"),
    )


def with_gated_energy_keys(
    history: DataFrame,
    max_gap_s: float = DEFAULT_MAX_GAP_S,
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Set ``sw_calculated_energy`` and ``energy_difference`` on every meter
    payload to the gated values recomputed over each station's history; a
    key whose value is NULL is removed.  Other rows and keys are unchanged.

    Only meter rows are shuffled and sorted.
    """
    x = energy_fields(integrate_power(meter_readings(history), max_gap_s, bucket_s=bucket_s))
    rewritten = J.set_keys(
        F.col("payload"), {"sw_calculated_energy": F.col("sw_kwh"), "energy_difference": F.col("energy_difference")}
    )
    changed = x.select("station_id", "seq", "created_at", "topic", rewritten.alias("payload"), "event_date")
    return changed.unionByName(history.filter(~is_meter(F.col("topic"))).select(*HISTORY_COLUMNS))


def replay_ingest_batch(packets: DataFrame, max_gap_s: float = DEFAULT_MAX_GAP_S) -> tuple[DataFrame, DataFrame]:
    """The whole landed packet set as history rows with the logger's gated
    energy keys, and the rejected packets for quarantine.

    ``packets`` are subscribed and free of copies (``read_packets``).  Late
    packets are placed by their receipt time, so the result does not depend
    on landing order.
    """
    accepted, rejected = split_decoded(decode_packets(packets))
    return with_gated_energy_keys(history_rows(accepted), max_gap_s), quarantine_rows(rejected)


def write_history(history: DataFrame, path: str) -> None:
    """Write history rows, replacing only the ``event_date`` partitions they
    cover.  Rows of a day are brought together first, and large days split, so
    that a task does not open a file for every day it holds."""
    (
        history.select(*HISTORY_COLUMNS)
        .hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def recompute_history_in_place(spark: SparkSession, path: str, max_gap_s: float = DEFAULT_MAX_GAP_S) -> None:
    """Rewrite the stored energy keys of a partitioned history table in place.

    Only the days holding meter rows are rewritten.  The recomputed rows are
    checkpointed first (to the session's reliable checkpoint folder), which
    cuts the lineage back to the files about to be replaced.
    """
    history = read_history(spark, path)
    days = history.filter(is_meter(F.col("topic"))).select("event_date").distinct()
    touched = history.join(days, "event_date", "left_semi")
    rewritten = with_gated_energy_keys(touched, max_gap_s).checkpoint(eager=True)
    write_history(rewritten, path)


def clean_history(history: DataFrame, folder: str) -> None:
    """Write ``history`` without second copies to ``folder/history``, by day,
    and the rows left out to ``folder/removed``."""
    second_copies(history).write.parquet(f"{folder}/copies")
    copies = history.sparkSession.read.schema("station_id string, seq bigint").parquet(f"{folder}/copies")
    write_history(history.join(copies, ["station_id", "seq"], "left_anti"), f"{folder}/history")
    write_history(history.join(copies, ["station_id", "seq"], "left_semi"), f"{folder}/removed")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a writing job, under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}/run-{uuid.uuid4().hex[:12]}"


__all__ = [
    "history_rows",
    "with_gated_energy_keys",
    "replay_ingest_batch",
    "write_history",
    "recompute_history_in_place",
    "clean_history",
    "checkpoint_root",
    "run_folder",
]
