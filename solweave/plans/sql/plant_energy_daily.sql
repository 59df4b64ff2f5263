-- Trapezoids between each panel's neighbouring readings, silences over a minute left out.
WITH d AS (SELECT DISTINCT ts_ms, location, panel_id, plant_id, panel_voltage, panel_current, panel_temperature
           FROM panel_readings WHERE location IS NOT NULL),
     p AS (SELECT location, plant_id, panel_id, ts_ms, avg(panel_voltage * panel_current) AS w
           FROM d WHERE isfinite(panel_voltage * panel_current) GROUP BY ALL),
     s AS (SELECT *, lead(ts_ms) OVER x - ts_ms AS ms, (w + lead(w) OVER x) / 2 AS mean_w
           FROM p WINDOW x AS (PARTITION BY location, plant_id, panel_id ORDER BY ts_ms))
SELECT location, plant_id, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS day,
       coalesce(sum(mean_w * ms / 3600000) FILTER (WHERE ms <= 60000), 0) AS energy_wh,
       CAST(coalesce(sum(ms) FILTER (WHERE ms <= 60000), 0) AS BIGINT) AS measured_ms
FROM s GROUP BY ALL
