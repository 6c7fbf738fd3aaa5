"""Reference SQL (DuckDB) for heartbeat queries."""

from swapyard.functions.sql_json import string, whole_number

HEARTBEAT_REBOOTS = f"""
WITH hb AS (
  SELECT station_id, seq, created_at, {whole_number('payload', 'uptime')} AS u
  FROM telemetry_history WHERE topic = 'SMN/HEARTBEAT'),
v AS (
  SELECT *, lag(u) OVER (PARTITION BY station_id ORDER BY created_at, seq) AS prev
  FROM hb WHERE u IS NOT NULL)
SELECT station_id, seq, created_at, prev AS previous_uptime_s, u AS uptime_s,
       timezone('UTC', make_timestamp(epoch_us(created_at) - u * 1000000)) AS boot_at
FROM v WHERE u < prev
"""

HEARTBEAT_STATUS_CHANGES = f"""
WITH hb AS (
  SELECT station_id, seq, created_at, coalesce({string('payload', 'system')}, 'OFFLINE') AS status
  FROM telemetry_history WHERE topic = 'SMN/HEARTBEAT'),
v AS (
  SELECT *, lag(status) OVER w AS previous_status, lag(seq) OVER w AS prev_seq
  FROM hb WINDOW w AS (PARTITION BY station_id ORDER BY created_at, seq))
SELECT station_id, seq, created_at, previous_status, status
FROM v WHERE prev_seq IS NULL OR previous_status <> status
"""
