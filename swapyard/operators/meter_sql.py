"""Reference SQL (DuckDB) for the meter series queries."""

from swapyard.functions.sql_json import first_present, is_one, number, present

P = "payload"

STATION_HISTORY = f"""
SELECT station_id, seq, created_at,
       {first_present(P, ['p_total', 'active_load'], 0)} / 1000 AS p_total_kw,
       {first_present(P, ['energy', 'hw_energy', 'hw'], 0)} / 1000 AS raw_energy_kwh
FROM telemetry_history
WHERE topic = 'SMN/EDU'
ORDER BY station_id, created_at, seq
"""

STATION_HISTORY_SOFTWARE = f"""
SELECT station_id, seq, created_at,
       {first_present(P, ['p_total', 'active_load'], 0)} / 1000 AS p_total_kw,
       {first_present(P, ['energy', 'hw_energy', 'hw'], 0)} / 1000 AS raw_energy_kwh,
       {first_present(P, ['sw_calculated_energy', 'sw_energy', 'sw'], 0)} AS sw_energy_kwh
FROM telemetry_history
WHERE topic = 'SMN/EDU'
ORDER BY station_id, created_at, seq
"""

PRODUCTION_HISTORY = f"""
SELECT station_id, seq, created_at,
       {number(P, 'p_total')} / 1000 AS p_total_kw,
       {number(P, 'energy')} AS raw_energy_wh,
       {number(P, 'sw_calculated_energy')} AS sw_energy_kwh,
       {number(P, 'energy')} / 1000 AS hw_energy_kwh
FROM telemetry_history
WHERE topic = 'SMN/EDU'
ORDER BY station_id, created_at, seq
"""

CLOSING_ENERGY = f"""
SELECT station_id, event_date,
       arg_max_null({first_present(P, ['energy', 'hw_energy', 'hw'], 0)} / 1000, (created_at, seq)) AS closing_kwh
FROM telemetry_history
WHERE topic = 'SMN/EDU'
GROUP BY station_id, event_date
"""

METER_SAG = f"""
WITH last AS (
  SELECT station_id, event_date,
         arg_max_null({first_present(P, ['sw_calculated_energy', 'sw_energy', 'sw'], 0)}, (created_at, seq)) AS sw_kwh,
         arg_max_null({first_present(P, ['energy', 'hw_energy', 'hw'], 0)} / 1000, (created_at, seq)) AS hw_kwh
  FROM telemetry_history
  WHERE topic = 'SMN/EDU'
  GROUP BY station_id, event_date)
SELECT station_id, event_date, sw_kwh, hw_kwh, sw_kwh - hw_kwh AS gap_kwh, sw_kwh > hw_kwh + 5.0 AS flagged
FROM last
"""

POWER_SOURCE_HISTORY = f"""
SELECT station_id, seq, created_at,
       CASE WHEN {is_one(P, 'gen1_mask')} OR {is_one(P, 'gen2_mask')} THEN 'GENERATOR ON' ELSE 'GRID UTILITY ACTIVE' END
         AS power_source
FROM telemetry_history
WHERE topic = 'SMN/EDU'
"""

HOURLY_LOAD_PROFILE = f"""
WITH m AS (
  SELECT station_id, date_trunc('hour', timezone('UTC', created_at)) AS h,
         {first_present(P, ['p_total', 'active_load'], 0)} / 1000 AS kw
  FROM telemetry_history WHERE topic = 'SMN/EDU')
SELECT station_id, timezone('UTC', h) AS hour, count(*) AS readings, avg(kw) AS mean_kw, max(kw) AS max_kw
FROM m GROUP BY station_id, h
"""

METER_OUTAGES = """
WITH m AS (
  SELECT station_id, seq, created_at,
         lag(seq) OVER w AS prev_seq, lag(created_at) OVER w AS prev_at
  FROM telemetry_history WHERE topic = 'SMN/EDU'
  WINDOW w AS (PARTITION BY station_id ORDER BY created_at, seq))
SELECT station_id, prev_seq AS start_seq, prev_at AS start_at, seq AS end_seq, created_at AS end_at,
       (epoch_us(created_at) - epoch_us(prev_at)) / 1e6 AS gap_s
FROM m WHERE prev_seq IS NOT NULL AND epoch_us(created_at) - epoch_us(prev_at) >= 5000000
"""

_HW = first_present(P, ["energy", "hw_energy", "hw"], 0)

METER_REGISTER_DROPS = f"""
WITH m AS (
  SELECT station_id, seq, created_at, {_HW} / 1000 AS kwh,
         ({present(P, 'energy')} OR {present(P, 'hw_energy')} OR {present(P, 'hw')}) AS has_key
  FROM telemetry_history WHERE topic = 'SMN/EDU'),
r AS (
  SELECT station_id, seq, created_at, kwh,
         lag(kwh) OVER (PARTITION BY station_id ORDER BY created_at, seq) AS prev
  FROM m WHERE has_key AND kwh IS NOT NULL)
SELECT station_id, seq, created_at, prev AS previous_kwh, kwh AS current_kwh, prev - kwh AS drop_kwh
FROM r WHERE kwh < prev
"""

_NEWEST_METER_DAY = "(SELECT max(event_date) FROM telemetry_history WHERE topic = 'SMN/EDU')"

STATION_DASHBOARD_HISTORY = STATION_HISTORY.replace(
    "WHERE topic = 'SMN/EDU'", f"WHERE topic = 'SMN/EDU' AND event_date = {_NEWEST_METER_DAY}"
)

ARCHIVE_EXPLORER = PRODUCTION_HISTORY.replace(
    "WHERE topic = 'SMN/EDU'", f"WHERE topic = 'SMN/EDU' AND event_date = {_NEWEST_METER_DAY}"
)

GENERATOR_RUNTIME_DAILY = f"""
WITH m AS (
  SELECT station_id, seq, created_at, event_date, ({is_one(P, 'gen1_mask')} OR {is_one(P, 'gen2_mask')}) AS g,
         lag(created_at) OVER w AS prev_at,
         lag({is_one(P, 'gen1_mask')} OR {is_one(P, 'gen2_mask')}) OVER w AS prev_g
  FROM telemetry_history WHERE topic = 'SMN/EDU'
  WINDOW w AS (PARTITION BY station_id ORDER BY created_at, seq))
SELECT station_id, event_date, count(*) AS meter_rows, count(*) FILTER (WHERE g) AS generator_rows,
       sum(CASE WHEN prev_g AND epoch_us(created_at) - epoch_us(prev_at) > 0
                 AND epoch_us(created_at) - epoch_us(prev_at) < 5000000
            THEN (epoch_us(created_at) - epoch_us(prev_at)) / 1e6 ELSE 0 END) AS generator_seconds
FROM m GROUP BY station_id, event_date
"""
