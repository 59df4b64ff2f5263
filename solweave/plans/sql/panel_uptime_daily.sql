-- Daily reporting time of each panel from its 60 s sessions, counted on the start day.
WITH t AS (SELECT DISTINCT location, plant_id, panel_id, ts_ms FROM panel_readings WHERE location IS NOT NULL),
     s AS (SELECT *, CASE WHEN lag(ts_ms) OVER w IS NULL OR ts_ms - lag(ts_ms) OVER w > 60000 THEN 1 ELSE 0 END AS st
           FROM t WINDOW w AS (PARTITION BY location, plant_id, panel_id ORDER BY ts_ms)),
     n AS (SELECT *, sum(st) OVER (PARTITION BY location, plant_id, panel_id ORDER BY ts_ms
                                   ROWS UNBOUNDED PRECEDING) AS sid FROM s),
     ss AS (SELECT location, plant_id, panel_id, min(ts_ms) AS a, max(ts_ms) AS b, count(*) AS reports
            FROM n GROUP BY location, plant_id, panel_id, sid)
SELECT location, plant_id, panel_id, DATE '1970-01-01' + CAST(floor(a / 86400000) AS INTEGER) AS day,
       count(*) AS sessions, sum(b - a) AS reporting_ms, sum(reports) AS reports
FROM ss GROUP BY 1, 2, 3, 4
