"""Reference SQL (DuckDB) for landing-zone queries."""

DUPLICATE_DELIVERIES = """
SELECT station_id, seq, any_value(received_at) AS received_at, any_value(topic) AS topic, count(*) AS copies
FROM packets GROUP BY station_id, seq HAVING count(*) > 1
"""

LATE_PACKETS = """
WITH d AS (SELECT DISTINCT ON (station_id, seq) station_id, seq, received_at, topic FROM packets),
h AS (
  SELECT *, max(received_at) OVER (PARTITION BY station_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM d)
SELECT station_id, seq, received_at, topic, (epoch_us(high) - epoch_us(received_at)) / 1e6 AS lateness_s
FROM h WHERE received_at < high
"""

READ_PACKETS = """
SELECT DISTINCT ON (station_id, seq) station_id, seq, received_at, topic, value
FROM packets WHERE topic = 'SMN' OR starts_with(topic, 'SMN/')
"""
