"""Reference SQL (DuckDB) for topic routing, slot addresses, states and grids."""

from swapyard.functions.sql_json import number_or, scalar_text, string

P = "payload"

LOOSE_SLOT = "(contains(topic, 'SLOT') AND topic <> 'SMN/EDU' AND topic <> 'SMN/HEARTBEAT')"


def _part(i: int) -> str:
    s = f"split_part(topic, '/', {i + 1})"
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END)"


DCU = _part(2)
SLOT = _part(4)

ROUTE_TOPICS = """
SELECT station_id, seq, topic,
       CASE WHEN topic = 'SMN/EDU' THEN 'meter' WHEN topic = 'SMN/HEARTBEAT' THEN 'heartbeat'
            WHEN contains(topic, 'SLOT') THEN 'slot' ELSE 'other' END AS kind,
       topic LIKE 'SMN/DCU/%/SLOT/%' AS strict_slot
FROM telemetry_history
"""

PARSE_SLOT_ADDRESS = f"""
SELECT station_id, seq, topic, {DCU} AS dcu_id, {SLOT} AS slot_id
FROM telemetry_history WHERE {LOOSE_SLOT}
"""

_STATUS_STATE = f"""CASE WHEN contains({string(P, 'status')}, 'FAULT') THEN 'fault'
            WHEN contains({string(P, 'status')}, 'CHARGING') THEN 'charging' ELSE 'standby' END"""

SLOT_STATE_HISTORY = f"""
SELECT station_id, seq, created_at, {number_or(P, 'bms_i', 0)} AS bms_i,
       {_STATUS_STATE} AS status_state,
       CASE WHEN {number_or(P, 'bms_i', 0)} > 0.5 THEN 'charging' ELSE 'standby' END AS current_state
FROM telemetry_history WHERE {LOOSE_SLOT}
"""

SLOT_STATE_MIX_DAILY = f"""
WITH s AS (
  SELECT station_id, event_date, {_STATUS_STATE} AS st,
         CASE WHEN {number_or(P, 'bms_i', 0)} > 0.5 THEN 'charging' ELSE 'standby' END AS cur
  FROM telemetry_history WHERE {LOOSE_SLOT})
SELECT station_id, event_date, count(*) AS readings,
       count(*) FILTER (WHERE st = 'charging') AS charging,
       count(*) FILTER (WHERE st = 'standby') AS standby,
       count(*) FILTER (WHERE st = 'fault') AS fault,
       count(*) FILTER (WHERE cur = 'charging') AS current_charging
FROM s GROUP BY station_id, event_date
"""

LATEST_BY_SLOT = f"""
WITH s AS (SELECT *, {DCU} AS dcu_id, {SLOT} AS slot_id FROM telemetry_history WHERE {LOOSE_SLOT})
SELECT station_id, dcu_id, slot_id,
       arg_max(seq, (created_at, seq)) AS seq, max((created_at, seq))[1] AS created_at,
       arg_max(topic, (created_at, seq)) AS topic, arg_max(payload, (created_at, seq)) AS payload
FROM s WHERE dcu_id IS NOT NULL AND slot_id IS NOT NULL
GROUP BY station_id, dcu_id, slot_id
"""

_GRID = """
  SELECT station_id, r AS rack, s AS slot
  FROM stations, unnest(range(1, racks + 1)) AS t1(r), unnest(range(1, slots_per_rack + 1)) AS t2(s)
"""


def _num0(key: str) -> str:
    return f"CASE WHEN payload IS NOT NULL THEN {number_or(P, key, 0)} END"


SLOT_GRID_BY_STATUS = f"""
WITH g AS ({_GRID}),
c AS (
  SELECT station_id, CAST(split_part(topic, '/', 3) AS INTEGER) AS rack, CAST(split_part(topic, '/', 5) AS INTEGER) AS slot,
         arg_max(payload, (created_at, seq)) AS payload
  FROM telemetry_history
  WHERE regexp_full_match(topic, 'SMN/DCU/[1-9][0-9]*/SLOT/[1-9][0-9]*')
  GROUP BY ALL)
SELECT g.station_id, g.rack, g.slot, printf('SLOT %02d', g.slot) AS label,
       CASE WHEN payload IS NULL THEN 'empty' ELSE {_STATUS_STATE} END AS state,
       CASE WHEN payload IS NOT NULL THEN {scalar_text(P, 'bms_id')} END AS bms_id,
       CASE WHEN payload IS NOT NULL THEN coalesce(split_part({scalar_text(P, 'bms_id')}, '-', -1), '') END AS short_id,
       {_num0('soc')} AS soc, {_num0('bms_v')} AS bms_v, {_num0('bms_i')} AS bms_i, {_num0('bms_temp')} AS bms_temp
FROM g LEFT JOIN c USING (station_id, rack, slot)
"""

SLOT_GRID_BY_CURRENT = f"""
WITH g AS ({_GRID}),
c AS (
  SELECT station_id, {DCU} AS rack, {SLOT} AS slot, arg_max(payload, (created_at, seq)) AS payload
  FROM telemetry_history WHERE {LOOSE_SLOT}
  GROUP BY ALL)
SELECT g.station_id, g.rack, g.slot,
       CASE WHEN payload IS NULL THEN 'empty'
            WHEN {number_or(P, 'bms_i', 0)} > 0.5 THEN 'charging' ELSE 'standby' END AS state,
       CASE WHEN payload IS NOT NULL THEN {scalar_text(P, 'bms_id')} END AS bms_id,
       CASE WHEN payload IS NOT NULL THEN coalesce(left({scalar_text(P, 'bms_id')}, 12), '---') END AS short_id,
       {_num0('soc')} AS soc, {_num0('bms_v')} AS bms_v, {_num0('bms_i')} AS bms_i, {_num0('bms_temp')} AS bms_temp
FROM g LEFT JOIN c USING (station_id, rack, slot)
"""

SLOT_ACTIVITY_DAILY = f"""
WITH s AS (
  SELECT h.station_id, h.event_date, {DCU} AS d, {SLOT} AS sl, {scalar_text('h.payload', 'bms_id')} AS b, st.racks, st.slots_per_rack
  FROM telemetry_history h JOIN stations st USING (station_id)
  WHERE contains(h.topic, 'SLOT') AND h.topic <> 'SMN/EDU' AND h.topic <> 'SMN/HEARTBEAT')
SELECT station_id, event_date, count(*) AS readings, count(DISTINCT (d, sl)) AS positions,
       count(DISTINCT b) FILTER (WHERE b <> '' AND b <> 'Unknown') AS packs
FROM s WHERE d BETWEEN 1 AND racks AND sl BETWEEN 1 AND slots_per_rack
GROUP BY station_id, event_date
"""
