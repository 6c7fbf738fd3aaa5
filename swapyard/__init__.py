"""swapyard: Spark-native telemetry analytics for fleets of battery-swap stations.

Stations publish JSON packets on MQTT-style topics under ``SMN/``: a meter
(``SMN/EDU``), a controller heartbeat (``SMN/HEARTBEAT``) and one topic per
charging slot (``SMN/DCU/{rack}/SLOT/{slot}``).  The package turns landed
packets into an append-only history table, integrates meter power into
software energy, keeps the live state of every station and slot, and
traces battery packs through the fleet, in batch and as Structured
Streaming jobs.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst prunes columns, pushes filters into the
Parquet scans and plans the shuffles.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
