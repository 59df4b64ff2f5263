-- Pearson correlation of panel current and cloud cover per location over matched pairs.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (
             PARTITION BY ts_ms, location, panel_id, plant_id, panel_voltage, panel_current, panel_temperature
             ORDER BY arrival_seq) AS rn FROM panel_readings) WHERE rn = 1),
     r AS (SELECT *, ts_ms - ts_ms % 5000 AS b FROM d),
     w AS (SELECT *, ts_ms - ts_ms % 5000 AS b FROM weather_obs),
     p AS (SELECT r.location, r.panel_current AS x, CAST(w.location_cloudiness AS DOUBLE) AS y
           FROM r JOIN w ON r.location = w.location_name AND r.b = w.b
            AND abs(epoch_us(r.record_ts) - epoch_us(w.record_ts)) <= 300000000
           WHERE r.panel_current IS NOT NULL AND NOT isnan(r.panel_current) AND w.location_cloudiness IS NOT NULL)
SELECT location, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson_r
FROM p GROUP BY location
