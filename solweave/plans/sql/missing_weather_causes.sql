-- The first cause that explains each reading without weather.
WITH r AS (SELECT location, ts_ms, epoch_us(record_ts) AS t, ts_ms - ts_ms % 5000 AS b,
                  lower(nfc_normalize(regexp_replace(location, '^\s+|\s+$', '', 'g'))) AS f FROM panel_readings),
     w AS (SELECT DISTINCT location_name AS name, epoch_us(record_ts) AS t, ts_ms - ts_ms % 5000 AS b,
                  lower(nfc_normalize(regexp_replace(location_name, '^\s+|\s+$', '', 'g'))) AS f FROM weather_obs WHERE location_name IS NOT NULL),
     c AS (SELECT location, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS day,
                  CASE WHEN location IS NULL THEN 'no_location'
                       WHEN EXISTS (SELECT 1 FROM w WHERE w.b = r.b AND w.f = r.f AND w.name <> r.location AND abs(w.t - r.t) <= 300000000) THEN 'name'
                       WHEN EXISTS (SELECT 1 FROM w WHERE w.b = r.b AND w.name = r.location) THEN 'record_time'
                       WHEN NOT EXISTS (SELECT 1 FROM w WHERE w.name = r.location) THEN 'never_polled'
                       ELSE 'no_observation' END AS cause
           FROM r WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.b = r.b AND w.name = r.location AND abs(w.t - r.t) <= 300000000))
SELECT location, day, cause, count(*) AS readings FROM c GROUP BY ALL
