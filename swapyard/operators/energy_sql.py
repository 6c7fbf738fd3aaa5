"""Reference SQL (DuckDB) for the software energy queries.

These state the integration row by row over each station's whole history,
with one window per station: the plain definition the bucketed Spark scan
must agree with.
"""

from swapyard.functions.sql_json import first_present, jtype, number, number_or, whole_number

P = "payload"

_METER_POWER = f"""
  SELECT station_id, seq, created_at, event_date, epoch_us(created_at) AS t,
         {number_or(P, 'p_total', 0)} AS p,
         {number_or(P, 'energy', 0)} AS e
  FROM telemetry_history WHERE topic = 'SMN/EDU'
"""


def _integrated(gated: bool) -> str:
    gate = "AND t - prev.t < 5000000" if gated else ""
    return f"""
WITH m AS ({_METER_POWER}),
u AS (
  SELECT *, last_value(CASE WHEN p IS NOT NULL THEN {{'t': t, 'p': p}} END IGNORE NULLS) OVER (
           PARTITION BY station_id ORDER BY created_at, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM m),
i AS (
  SELECT *, t - prev.t AS dt,
         CASE WHEN p IS NOT NULL THEN
           CASE WHEN prev IS NOT NULL AND t - prev.t > 0 {gate} THEN prev.p * (t - prev.t) ELSE 0 END
         END AS inc
  FROM u),
s AS (
  SELECT *, CASE WHEN p IS NOT NULL THEN sum(inc) OVER (
           PARTITION BY station_id ORDER BY created_at, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 3.6e12 END AS total
  FROM i)
"""


GATED_ENERGY = _integrated(True) + """
SELECT station_id, seq, created_at, round(total, 4) AS sw_kwh, round(total - e / 1000, 4) AS energy_difference
FROM s
"""

UNGATED_ENERGY = _integrated(False) + """
SELECT station_id, seq, created_at, round(total, 4) AS sw_kwh
FROM s
"""

STATION_ENERGY_TOTALS = _integrated(True) + """
SELECT station_id,
       round(arg_max(total, (created_at, seq)) FILTER (WHERE p IS NOT NULL), 4) AS total_kwh,
       count(*) AS meter_rows,
       count(*) FILTER (WHERE p IS NOT NULL) AS usable_rows,
       count(*) FILTER (WHERE p IS NOT NULL AND dt > 0 AND dt < 5000000) AS gated_intervals,
       count(*) FILTER (WHERE p IS NOT NULL AND dt >= 5000000) AS outage_intervals
FROM s GROUP BY station_id
"""

DAILY_ENERGY_BALANCE = _integrated(True) + f"""
, d AS (
  SELECT s.*, {first_present('h.payload', ['energy', 'hw_energy', 'hw'], 0)} / 1000 AS hw,
         {number('h.payload', 'sw_calculated_energy')} AS stored
  FROM s JOIN telemetry_history h USING (station_id, seq))
SELECT station_id, event_date,
       round(sum(inc) / 3.6e12, 4) AS sw_added_kwh,
       round(arg_max(total, (created_at, seq)) FILTER (WHERE p IS NOT NULL), 4) AS sw_close_kwh,
       arg_min_null(hw, (created_at, seq)) AS hw_open_kwh,
       arg_max_null(hw, (created_at, seq)) AS hw_close_kwh,
       arg_max_null(hw, (created_at, seq)) - arg_min_null(hw, (created_at, seq)) AS hw_added_kwh,
       arg_max_null(stored, (created_at, seq)) AS stored_sw_close_kwh
FROM d GROUP BY station_id, event_date
"""

UPTIME_ENERGY = f"""
WITH r AS (
  SELECT station_id, seq, created_at, topic = 'SMN/EDU' AS is_meter,
         CASE WHEN topic = 'SMN/EDU' THEN {number_or(P, 'p_total', 0)} END AS p,
         CASE WHEN topic = 'SMN/HEARTBEAT' THEN
           CASE WHEN {jtype(P, 'uptime')} IS NULL THEN 0 ELSE {whole_number(P, 'uptime')} END END AS set_uptime
  FROM telemetry_history WHERE topic IN ('SMN/EDU', 'SMN/HEARTBEAT')),
c AS (
  SELECT *, coalesce(last_value(set_uptime IGNORE NULLS) OVER (
           PARTITION BY station_id ORDER BY created_at, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS uptime_s
  FROM r)
SELECT station_id, seq, created_at, uptime_s, round(p / 1000 * (uptime_s / 3600), 4) AS kwh
FROM c WHERE is_meter
"""

STORED_ENERGY_AUDIT = _integrated(True) + f"""
, d AS (
  SELECT s.station_id, s.event_date, round(s.total, 4) AS sw_kwh, {number('h.payload', 'sw_calculated_energy')} AS stored
  FROM s JOIN telemetry_history h USING (station_id, seq))
SELECT station_id, event_date, count(*) AS rows, count(stored) AS with_stored,
       count(*) FILTER (WHERE abs(stored - sw_kwh) <= 0.0001 + 1e-9) AS matching,
       max(abs(stored - sw_kwh)) AS max_abs_diff
FROM d GROUP BY station_id, event_date
"""

