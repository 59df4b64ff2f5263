-- Hourly rollup of enriched rows per location.
WITH r AS (SELECT *, ts_ms - ts_ms % 5000 AS b FROM panel_readings),
     w AS (SELECT *, ts_ms - ts_ms % 5000 AS b FROM weather_obs),
     e AS (SELECT r.location AS location_name, r.ts_ms, r.panel_voltage, r.panel_current,
                  w.ts_ms IS NOT NULL AS m, coalesce(w.location_cloudiness, 0) AS cloud
           FROM r LEFT JOIN w ON r.location = w.location_name AND r.b = w.b
            AND abs(epoch_us(r.record_ts) - epoch_us(w.record_ts)) <= 300000000)
SELECT location_name, epoch_ms(ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000) AS hour,
       count(*) AS rows, count(*) FILTER (WHERE m) AS matched_rows,
       avg(CASE WHEN NOT isnan(panel_voltage) AND NOT isnan(panel_current)
                THEN panel_voltage * panel_current END) AS avg_power_w,
       avg(CASE WHEN m THEN cloud END) AS avg_cloudiness
FROM e GROUP BY 1, 2
