-- Panel temperature above air temperature per panel and day, over matching pairs.
WITH r AS (SELECT *, ts_ms - ts_ms % 5000 AS b FROM panel_readings),
     w AS (SELECT *, ts_ms - ts_ms % 5000 AS b FROM weather_obs),
     p AS (SELECT r.location, r.plant_id, r.panel_id,
                  DATE '1970-01-01' + CAST(floor(r.ts_ms / 86400000) AS INTEGER) AS day,
                  r.panel_temperature - CAST(w.location_temperature AS DOUBLE) AS excess
           FROM r JOIN w ON r.location = w.location_name AND r.b = w.b
            AND abs(epoch_us(r.record_ts) - epoch_us(w.record_ts)) <= 300000000
           WHERE r.panel_temperature IS NOT NULL AND NOT isnan(r.panel_temperature)
             AND w.location_temperature IS NOT NULL)
SELECT location, plant_id, panel_id, day, count(*) AS pairs, avg(excess) AS avg_excess_c,
       max(excess) AS max_excess_c
FROM p GROUP BY 1, 2, 3, 4
