-- Reporting sessions of each panel, split at silences over 60 s.
WITH t AS (SELECT DISTINCT location, plant_id, panel_id, ts_ms FROM panel_readings WHERE location IS NOT NULL),
     s AS (SELECT *, CASE WHEN lag(ts_ms) OVER w IS NULL OR ts_ms - lag(ts_ms) OVER w > 60000 THEN 1 ELSE 0 END AS st
           FROM t WINDOW w AS (PARTITION BY location, plant_id, panel_id ORDER BY ts_ms)),
     n AS (SELECT *, sum(st) OVER (PARTITION BY location, plant_id, panel_id ORDER BY ts_ms
                                   ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT location, plant_id, panel_id, min(ts_ms) AS session_start_ms, max(ts_ms) AS session_end_ms,
       count(*) AS reports
FROM n GROUP BY location, plant_id, panel_id, sid
