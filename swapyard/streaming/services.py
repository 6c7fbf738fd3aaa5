"""The long-running services, each a set of streaming queries over one
landing folder.

``trigger`` is any ``DataStreamWriter.trigger`` keyword set:
``{"processingTime": "10 seconds"}`` for a service, ``{"availableNow": True}``
to process what has landed and stop.

Each micro-batch takes about a gigabyte of landed files, or at most
``max_files_per_trigger`` files where that is given, so catching up on a
backlog runs as many bounded micro-batches rather than one that holds a busy
station's whole backlog in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from swapyard.operators.energy import DEFAULT_MAX_GAP_S
from swapyard.session import keep_state_on_disk, ship_to_executors
from swapyard.sources.packets import read_packets
from swapyard.streaming import jobs


@dataclass
class Folders:
    """Where a service keeps its outputs and checkpoints."""

    root: str

    def out(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"


def prepare(spark: SparkSession) -> None:
    ship_to_executors(spark)
    keep_state_on_disk(spark)


def logger_ingest(
    spark: SparkSession,
    landing: str,
    folders: Folders,
    trigger: dict,
    max_gap_s: float = DEFAULT_MAX_GAP_S,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """The logger: accepted packets with gated energy on meter payloads are
    appended to ``history`` (partitioned by ``event_date``); rejected packets
    go to ``quarantine`` with their reason."""
    prepare(spark)
    packets = jobs.packet_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    history = jobs.start_to_parquet(
        jobs.logger_history(packets, max_gap_s), folders.out("history"), folders.checkpoint("history"), trigger, "event_date"
    )
    packets = jobs.packet_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    quarantine = jobs.start_to_parquet(
        jobs.quarantine_stream(packets), folders.out("quarantine"), folders.checkpoint("quarantine"), trigger, "event_date"
    )
    return [history, quarantine]


def combined_ingest(
    spark: SparkSession, landing: str, folders: Folders, trigger: dict, max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """The second dashboard's ingest: history with uptime-based energy on
    meter payloads, the rejected packets with their reason, and the raw
    accepted packets fed to the live state before any enrichment."""
    prepare(spark)
    def packets():
        return jobs.packet_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)

    history = jobs.start_to_parquet(
        jobs.combined_history(packets()), folders.out("history"), folders.checkpoint("history"), trigger, "event_date"
    )
    rejected = jobs.start_to_parquet(
        jobs.quarantine_stream(packets()), folders.out("rejected"), folders.checkpoint("rejected"), trigger, "event_date"
    )
    live = jobs.start_live_state(packets(), folders.out("live_state"), folders.checkpoint("live_state"), trigger)
    return [history, rejected, live]


def gated_energy_stream(spark, landing, folders: Folders, trigger, max_gap_s=DEFAULT_MAX_GAP_S, max_files_per_trigger=None):
    """Gated energy per meter packet, appended to ``gated_energy``."""
    prepare(spark)
    packets = jobs.packet_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    return [
        jobs.start_to_parquet(
            jobs.gated_energy_stream(packets, max_gap_s), folders.out("gated_energy"), folders.checkpoint("gated_energy"), trigger
        )
    ]


def uptime_energy_stream(spark, landing, folders: Folders, trigger, max_files_per_trigger=None):
    """Uptime-based energy per meter packet, appended to ``uptime_energy``."""
    prepare(spark)
    packets = jobs.packet_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    return [
        jobs.start_to_parquet(
            jobs.uptime_energy_stream(packets), folders.out("uptime_energy"), folders.checkpoint("uptime_energy"), trigger
        )
    ]


def live_state_stream(spark, landing, folders: Folders, trigger=None, max_files_per_trigger=None):
    """The live state snapshot ``live_state``, written anew every 2 seconds by default."""
    prepare(spark)
    packets = jobs.packet_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    return [jobs.start_live_state(packets, folders.out("live_state"), folders.checkpoint("live_state"), trigger)]


def ingest_health_stream(spark, landing, folders: Folders, trigger, max_files_per_trigger=None):
    """Per-station counter changes appended to ``ingest_counters``; the newest row per station is current."""
    prepare(spark)
    changes = jobs.ingest_counters(spark, landing, max_files_per_trigger=max_files_per_trigger)
    return [jobs.start_to_parquet(changes, folders.out("ingest_counters"), folders.checkpoint("ingest_counters"), trigger)]


def packet_stall_alerts(spark, landing, folders: Folders, trigger=None, max_files_per_trigger=None):
    """The snapshot ``stall_alerts``: every station's stalls of 30 seconds or
    more, brought up to date every 30 seconds by default."""
    prepare(spark)
    packets = read_packets(spark, landing, topic_filter=None, streaming=True, max_files_per_trigger=max_files_per_trigger)
    started = jobs.start_stall_alerts(
        packets, folders.out("activity_runs"), folders.out("stall_alerts"), folders.checkpoint("stall_alerts"), trigger or {"processingTime": "30 seconds"}
    )
    return [started]


def watchdog_stream(spark, landing, folders: Folders, trigger=None, interval_s=jobs.WATCHDOG_INTERVAL_S, max_files_per_trigger=None):
    """Watchdog reports appended to ``watchdog``, every 30 s of silence per station in service mode."""
    prepare(spark)
    catch_up = bool(trigger and (trigger.get("availableNow") or trigger.get("once")))
    reports = jobs.watchdog(spark, landing, interval_s, max_files_per_trigger=max_files_per_trigger, timeouts=not catch_up)
    return [
        jobs.start_to_parquet(
            reports,
            folders.out("watchdog"),
            folders.checkpoint("watchdog"),
            trigger or {"processingTime": f"{interval_s} seconds"},
        )
    ]


def wait_all(queries: list[StreamingQuery]) -> None:
    """Block until every query has stopped (for ``availableNow`` runs)."""
    for q in queries:
        q.awaitTermination()
