-- One line per UTC day for the whole fleet.
WITH r AS (SELECT *, ts_ms - ts_ms % 5000 AS b FROM panel_readings),
     w AS (SELECT *, ts_ms - ts_ms % 5000 AS b FROM weather_obs),
     f AS (SELECT r.*, DATE '1970-01-01' + CAST(floor(r.ts_ms / 86400000) AS INTEGER) AS day,
                  EXISTS (SELECT 1 FROM w WHERE r.location = w.location_name AND r.b = w.b
                          AND abs(epoch_us(r.record_ts) - epoch_us(w.record_ts)) <= 300000000) AS m
           FROM r)
SELECT day, count(*) AS readings,
       count(DISTINCT CASE WHEN location IS NOT NULL THEN (location, plant_id, panel_id) END) AS panels,
       count(DISTINCT CASE WHEN location IS NOT NULL THEN (location, plant_id) END) AS plants,
       (count(*) FILTER (WHERE m)) / count(*) AS matched_share,
       (count(*) FILTER (WHERE epoch_us(record_ts) // 1000 - ts_ms > 300000)) / count(*) AS late_share
FROM f GROUP BY day
