-- Readings per (location, number of matching observations).
WITH r AS (SELECT *, ts_ms - ts_ms % 5000 AS b, row_number() OVER () AS rid FROM panel_readings),
     w AS (SELECT *, ts_ms - ts_ms % 5000 AS b FROM weather_obs),
     k AS (SELECT r.rid, any_value(r.location) AS location, count(w.ts_ms) AS matches
           FROM r LEFT JOIN w ON r.location = w.location_name AND r.b = w.b
            AND abs(epoch_us(r.record_ts) - epoch_us(w.record_ts)) <= 300000000
           GROUP BY r.rid)
SELECT location, matches, count(*) AS readings FROM k GROUP BY location, matches
