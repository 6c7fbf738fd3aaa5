"""Reference SQL (DuckDB) for the live views."""

from swapyard.functions.sql_json import jtype, number_or, text_of, whole_number

LATEST_BY_TOPIC = """
SELECT station_id, topic, arg_max(seq, (created_at, seq)) AS seq, max((created_at, seq))[1] AS created_at,
       arg_max(payload, (created_at, seq)) AS payload
FROM telemetry_history GROUP BY station_id, topic
"""

PHASE_READINGS = f"""
WITH m AS (
  SELECT station_id, arg_max(payload, (created_at, seq)) AS payload
  FROM telemetry_history WHERE topic = 'SMN/EDU' GROUP BY station_id)
SELECT station_id, phase, voltage, current FROM (
  SELECT station_id, 1 AS phase, {number_or('payload', 'v1', 0)} AS voltage, {number_or('payload', 'i1', 0)} AS current, payload FROM m
  UNION ALL SELECT station_id, 2, {number_or('payload', 'v2', 0)}, {number_or('payload', 'i2', 0)}, payload FROM m
  UNION ALL SELECT station_id, 3, {number_or('payload', 'v3', 0)}, {number_or('payload', 'i3', 0)}, payload FROM m)
WHERE regexp_replace(payload, '\\s', '', 'g') <> '{{}}'
"""

_M = "m"
_H = "hb"


def _uptime() -> str:
    return f"(CASE WHEN {jtype(_H, 'uptime')} IS NULL THEN 0 ELSE {whole_number(_H, 'uptime')} END)"


def _load() -> str:
    return f"({number_or(_M, 'p_total', 0)} / 1000)"


def _mask_on(key: str) -> str:
    t = jtype(_M, key)
    s = text_of(_M, key)
    return f"coalesce(CASE WHEN {t} IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST({s} AS DOUBLE) = 1 WHEN {t} = 'BOOLEAN' THEN {s} = 'true' END, false)"


STATION_DASHBOARD_LIVE = f"""
WITH n AS (
  SELECT station_id,
         arg_max(payload, (created_at, seq)) FILTER (WHERE topic = 'SMN/EDU') AS m,
         arg_max(payload, (created_at, seq)) FILTER (WHERE topic = 'SMN/HEARTBEAT') AS hb
  FROM telemetry_history GROUP BY station_id),
s AS (SELECT st.station_id, n.m, n.hb FROM stations st LEFT JOIN n USING (station_id))
SELECT station_id, {_load()} AS load_kw, {number_or(_M, 'energy', 0)} AS hw_wh, {number_or(_M, 'energy', 0)} / 1000 AS hw_kwh,
       {_uptime()} AS uptime_s,
       CASE WHEN {_uptime()} IS NOT NULL THEN printf('%dd %dh %dm', {_uptime()} // 86400, ({_uptime()} % 86400) // 3600, ({_uptime()} % 3600) // 60) END AS uptime_text,
       CASE WHEN {jtype(_H, 'system')} IS NULL THEN 'OFFLINE' WHEN {jtype(_H, 'system')} = 'NULL' THEN NULL
            ELSE json_extract_string({_H}, '$.system') END AS system,
       {_load()} * ({_uptime()} / 3600) AS sw_kwh,
       CASE WHEN {_mask_on('gen1_mask')} OR {_mask_on('gen2_mask')} THEN 'GENERATOR ON' ELSE 'GRID UTILITY ACTIVE' END AS power_source
FROM s
"""
