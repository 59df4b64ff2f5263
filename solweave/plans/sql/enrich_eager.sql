-- Every matching pair, plus a -1 row for each reading with no matching
-- observation that arrived before it.
WITH r AS (SELECT *, ts_ms - ts_ms % 5000 AS b FROM panel_readings),
     w AS (SELECT *, ts_ms - ts_ms % 5000 AS b FROM weather_obs)
SELECT r.panel_id, r.plant_id, r.ts_ms, r.location AS location_name,
       CAST(coalesce(w.location_temperature, 0) AS FLOAT) AS location_temperature,
       CAST(coalesce(w.location_humidity, 0) AS INTEGER) AS location_humidity,
       CAST(coalesce(w.location_pressure, 0) AS INTEGER) AS location_pressure,
       CAST(coalesce(w.location_cloudiness, 0) AS INTEGER) AS location_cloudiness,
       r.panel_voltage, r.panel_current, r.panel_temperature
FROM r JOIN w ON r.location = w.location_name AND r.b = w.b
 AND abs(epoch_us(r.record_ts) - epoch_us(w.record_ts)) <= 300000000
UNION ALL
SELECT r.panel_id, r.plant_id, r.ts_ms, r.location,
       CAST(-1 AS FLOAT), -1, -1, -1, r.panel_voltage, r.panel_current, r.panel_temperature
FROM r WHERE NOT EXISTS (
  SELECT 1 FROM w WHERE r.location = w.location_name AND r.b = w.b
   AND abs(epoch_us(r.record_ts) - epoch_us(w.record_ts)) <= 300000000
   AND w.arrival_seq < r.arrival_seq)
