-- Readings left-joined to weather: exact location, same 5 s bucket
-- (t - t % P, remainder with the sign of t), record times within 300 s.
WITH r AS (SELECT *, ts_ms - ts_ms % 5000 AS b FROM panel_readings),
     w AS (SELECT *, ts_ms - ts_ms % 5000 AS b FROM weather_obs)
SELECT r.panel_id, r.plant_id, r.ts_ms, r.location AS location_name,
       CAST(CASE WHEN w.ts_ms IS NULL THEN -1 ELSE coalesce(w.location_temperature, 0) END AS FLOAT) AS location_temperature,
       CAST(CASE WHEN w.ts_ms IS NULL THEN -1 ELSE coalesce(w.location_humidity, 0) END AS INTEGER) AS location_humidity,
       CAST(CASE WHEN w.ts_ms IS NULL THEN -1 ELSE coalesce(w.location_pressure, 0) END AS INTEGER) AS location_pressure,
       CAST(CASE WHEN w.ts_ms IS NULL THEN -1 ELSE coalesce(w.location_cloudiness, 0) END AS INTEGER) AS location_cloudiness,
       r.panel_voltage, r.panel_current, r.panel_temperature
FROM r LEFT JOIN w
  ON r.location = w.location_name AND r.b = w.b
 AND abs(epoch_us(r.record_ts) - epoch_us(w.record_ts)) <= 300000000
