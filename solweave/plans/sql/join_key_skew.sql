-- The 20 (location, bucket) keys with the most reading x observation pairs.
WITH r AS (SELECT location, ts_ms - ts_ms % 5000 AS bucket_ms, count(*) AS readings
           FROM panel_readings WHERE location IS NOT NULL GROUP BY 1, 2),
     w AS (SELECT location_name AS location, ts_ms - ts_ms % 5000 AS bucket_ms, count(*) AS observations
           FROM weather_obs WHERE location_name IS NOT NULL GROUP BY 1, 2)
SELECT location, bucket_ms, readings, observations, readings * observations AS pairs
FROM r JOIN w USING (location, bucket_ms)
ORDER BY pairs DESC, location, bucket_ms LIMIT 20
