"""Reference SQL (DuckDB) for battery pack queries."""

from swapyard.functions.sql_json import number, scalar_text, string

VALID = "bms_id IS NOT NULL AND bms_id <> '' AND bms_id <> 'Unknown'"
DAY = "CAST(timezone('UTC', created_at) AS DATE)"

DISTINCT_BATTERY_IDS = f"""
SELECT DISTINCT event_date, {scalar_text('payload', 'bms_id')} AS bms_id
FROM telemetry_history
WHERE topic LIKE 'SMN/DCU/%/SLOT/%' AND {scalar_text('payload', 'bms_id')} IS NOT NULL
"""

SLOT_HISTORY_DAY = """
SELECT station_id, seq, created_at, dcu_id, slot_id, bms_id, soc, soh, bms_v, bms_i, instantaneous_slot_efficiency
FROM slot_analytics ORDER BY station_id, created_at, seq
"""

VALID_PACK_IDS = f"""
WITH f AS (
  SELECT {DAY} AS day, bms_id, min((created_at, seq)) AS f
  FROM slot_analytics WHERE {VALID} GROUP BY ALL)
SELECT day, bms_id, f[1] AS first_seen_at, f[2] AS first_seq,
       CAST(row_number() OVER (PARTITION BY day ORDER BY f[1], f[2], bms_id) AS INTEGER) AS rank
FROM f
"""

PACK_SUMMARY = f"""
WITH d AS (SELECT DISTINCT * FROM slot_analytics WHERE {VALID})
SELECT {DAY} AS day, bms_id, count(*) AS readings,
       max(CASE WHEN NOT isnan(soc) THEN soc END) AS max_soc,
       CASE WHEN NOT isnan(arg_max_null(soh, (created_at, seq))) THEN arg_max_null(soh, (created_at, seq)) END AS last_soh,
       avg(CASE WHEN NOT isnan(instantaneous_slot_efficiency) THEN instantaneous_slot_efficiency END) AS mean_efficiency
FROM d GROUP BY ALL
"""

PACK_HEALTH_TREND = f"""
WITH d AS (SELECT DISTINCT * FROM slot_analytics WHERE {VALID}),
g AS (
  SELECT bms_id,
         arg_min((created_at, soh), (created_at, seq)) FILTER (WHERE soh IS NOT NULL AND NOT isnan(soh)) AS f,
         arg_max((created_at, soh), (created_at, seq)) FILTER (WHERE soh IS NOT NULL AND NOT isnan(soh)) AS l,
         count(DISTINCT {DAY}) AS days, count(DISTINCT station_id) AS stations
  FROM d GROUP BY bms_id)
SELECT bms_id, f[1] AS first_at, f[2] AS first_soh, l[1] AS last_at, l[2] AS last_soh, l[2] - f[2] AS change, days, stations
FROM g WHERE f IS NOT NULL
"""

SLOT_ANALYTICS_PACK_DAY = f"""
WITH d AS (SELECT DISTINCT * FROM slot_analytics)
SELECT station_id, dcu_id, slot_id, {DAY} AS day, count(*) AS readings,
       count(DISTINCT bms_id) FILTER (WHERE {VALID}) AS packs,
       avg(CASE WHEN NOT isnan(instantaneous_slot_efficiency) THEN instantaneous_slot_efficiency END) AS mean_efficiency
FROM d GROUP BY ALL
"""

PACK_LAST_SEEN = f"""
WITH s AS (
  SELECT station_id, seq, created_at, topic, {string('payload', 'bms_id')} AS bms_id,
         CASE WHEN regexp_full_match(split_part(topic, '/', 3), '[+-]?[0-9]+') THEN TRY_CAST(split_part(topic, '/', 3) AS INTEGER) END AS dcu_id,
         CASE WHEN regexp_full_match(split_part(topic, '/', 5), '[+-]?[0-9]+') THEN TRY_CAST(split_part(topic, '/', 5) AS INTEGER) END AS slot_id,
         {number('payload', 'soc')} AS soc
  FROM telemetry_history
  WHERE contains(topic, 'SLOT') AND topic <> 'SMN/EDU' AND topic <> 'SMN/HEARTBEAT')
SELECT bms_id, arg_max(station_id, (created_at, seq, station_id)) AS station_id,
       arg_max(seq, (created_at, seq, station_id)) AS seq, max((created_at, seq, station_id))[1] AS created_at,
       arg_max(topic, (created_at, seq, station_id)) AS topic, arg_max_null(dcu_id, (created_at, seq, station_id)) AS dcu_id,
       arg_max_null(slot_id, (created_at, seq, station_id)) AS slot_id, arg_max_null(soc, (created_at, seq, station_id)) AS soc,
       count(*) AS readings
FROM s WHERE {VALID} GROUP BY bms_id
"""

# The pack a trace opens on: the one with most readings (ties by id).
_BUSIEST_HISTORY_PACK = f"""
  SELECT b FROM (
    SELECT {string('payload', 'bms_id')} AS b, count(*) AS n FROM telemetry_history
    WHERE topic LIKE 'SMN/DCU/%/SLOT/%' GROUP BY b)
  WHERE b IS NOT NULL AND b <> '' AND b <> 'Unknown' ORDER BY n DESC, b LIMIT 1
"""

BATTERY_TRACE = f"""
SELECT station_id, seq, created_at, topic, {number('payload', 'soc')} AS soc,
       {number('payload', 'bms_v')} AS voltage, {number('payload', 'bms_i')} AS current
FROM telemetry_history
WHERE topic LIKE 'SMN/DCU/%/SLOT/%' AND {string('payload', 'bms_id')} = ({_BUSIEST_HISTORY_PACK})
ORDER BY station_id, created_at, seq
"""

PACK_TIMELINE = f"""
SELECT station_id, seq, created_at, dcu_id, slot_id, soc, bms_v, bms_i, soh, instantaneous_slot_efficiency
FROM slot_analytics
WHERE bms_id = (SELECT bms_id FROM slot_analytics WHERE {VALID} GROUP BY bms_id ORDER BY count(*) DESC, bms_id LIMIT 1)
ORDER BY created_at, seq
"""

PACK_CHARGE_SESSIONS = f"""
WITH s AS (
  SELECT station_id, seq, created_at, {string('payload', 'bms_id')} AS bms_id,
         CASE WHEN regexp_full_match(split_part(topic, '/', 3), '[+-]?[0-9]+') THEN TRY_CAST(split_part(topic, '/', 3) AS INTEGER) END AS dcu_id,
         CASE WHEN regexp_full_match(split_part(topic, '/', 5), '[+-]?[0-9]+') THEN TRY_CAST(split_part(topic, '/', 5) AS INTEGER) END AS slot_id,
         {number('payload', 'soc')} AS soc,
         CASE WHEN json_type(list_reverse(json_extract(payload, '$.*'))[list_position(list_reverse(json_keys(payload)), 'bms_i')]) IS NULL
              THEN 0.0 ELSE {number('payload', 'bms_i')} END AS bms_i
  FROM telemetry_history
  WHERE contains(topic, 'SLOT') AND topic <> 'SMN/EDU' AND topic <> 'SMN/HEARTBEAT'),
v AS (SELECT *, coalesce(bms_i > 0.5, false) AS charging FROM s WHERE {VALID} AND dcu_id IS NOT NULL AND slot_id IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(seq) OVER w IS NULL OR (lag(station_id) OVER w, lag(dcu_id) OVER w, lag(slot_id) OVER w, lag(charging) OVER w)
                      IS DISTINCT FROM (station_id, dcu_id, slot_id, charging) THEN 1 ELSE 0 END AS new_run
  FROM v WINDOW w AS (PARTITION BY bms_id ORDER BY created_at, seq, station_id)),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY bms_id ORDER BY created_at, seq, station_id ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT bms_id, any_value(station_id) AS station_id, any_value(dcu_id) AS dcu_id, any_value(slot_id) AS slot_id,
       min(created_at) AS started_at, arg_min(seq, (created_at, seq, station_id)) AS first_seq,
       max(created_at) AS ended_at, count(*) AS readings,
       arg_min_null(soc, (created_at, seq, station_id)) AS soc_start, arg_max_null(soc, (created_at, seq, station_id)) AS soc_end,
       arg_max_null(soc, (created_at, seq, station_id)) - arg_min_null(soc, (created_at, seq, station_id)) AS soc_gained,
       avg(bms_i) AS mean_current_a
FROM r WHERE charging GROUP BY bms_id, run
"""
