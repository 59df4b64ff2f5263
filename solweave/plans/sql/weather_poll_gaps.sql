-- Steps between consecutive distinct observation times of a place, over 30 s and at most 3600 s.
WITH t AS (SELECT DISTINCT location_name, ts_ms FROM weather_obs WHERE location_name IS NOT NULL),
     g AS (SELECT location_name, lag(ts_ms) OVER (PARTITION BY location_name ORDER BY ts_ms) AS a, ts_ms AS b FROM t)
SELECT location_name, a AS gap_start_ms, b AS gap_end_ms, b - a AS gap_ms
FROM g WHERE a IS NOT NULL AND b - a > 30000 AND b - a <= 3600000
