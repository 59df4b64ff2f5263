-- Share of readings with at least one matching observation, per location and UTC day.
WITH r AS (SELECT *, ts_ms - ts_ms % 5000 AS b FROM panel_readings),
     w AS (SELECT *, ts_ms - ts_ms % 5000 AS b FROM weather_obs),
     f AS (SELECT r.location, DATE '1970-01-01' + CAST(floor(r.ts_ms / 86400000) AS INTEGER) AS day,
                  EXISTS (SELECT 1 FROM w WHERE r.location = w.location_name AND r.b = w.b
                          AND abs(epoch_us(r.record_ts) - epoch_us(w.record_ts)) <= 300000000) AS m
           FROM r)
SELECT location, day, count(*) AS readings, count(*) FILTER (WHERE m) AS matched,
       (count(*) FILTER (WHERE m)) / count(*) AS matched_share
FROM f GROUP BY location, day
