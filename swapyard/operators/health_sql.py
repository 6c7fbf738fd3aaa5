"""Reference SQL (DuckDB) for feed health queries, at the newest packet time
and over the whole landed period, as the registered jobs run them."""

STALLED_STATIONS = """
WITH t AS (SELECT max(received_at) AS as_of FROM packets),
p AS (
  SELECT station_id, max(received_at) AS last_received_at,
         count(*) FILTER (WHERE received_at >= t.as_of - INTERVAL 30 SECOND) AS recent
  FROM packets, t WHERE received_at < t.as_of GROUP BY station_id)
SELECT s.station_id, p.last_received_at, (epoch_us(t.as_of) - epoch_us(p.last_received_at)) / 1e6 AS age_s
FROM stations s LEFT JOIN p USING (station_id), t
WHERE coalesce(p.recent, 0) = 0
"""

LOGGER_WATCHDOG = """
WITH d AS (SELECT DISTINCT ON (station_id, seq) station_id, seq, received_at FROM packets),
span AS (SELECT date_trunc('minute', timezone('UTC', min(received_at))) AS s0, max(received_at) AS t1 FROM d),
b AS (SELECT timezone('UTC', s0) AS t0, t1 FROM span),
ticks AS (
  SELECT st.station_id, k, b.t0 + k * INTERVAL 30 SECOND AS tick
  FROM (SELECT DISTINCT station_id FROM d) st, b,
       range(1, CAST(floor((epoch_us(b.t1) - epoch_us(b.t0)) / 30000000) AS BIGINT) + 1) AS r(k)),
c AS (
  SELECT t.station_id, t.k, t.tick,
         (SELECT count(*) FROM d, b WHERE d.station_id = t.station_id AND d.received_at >= b.t0 AND d.received_at < t.tick) AS packets,
         (SELECT max(received_at) FROM d WHERE d.station_id = t.station_id AND d.received_at < t.tick) AS newest
  FROM ticks t)
SELECT station_id, tick, packets, (epoch_us(tick) - epoch_us(newest)) / 1e6 AS age_s,
       packets = coalesce(lag(packets) OVER (PARTITION BY station_id ORDER BY k), 0) AS stalled
FROM c
"""
