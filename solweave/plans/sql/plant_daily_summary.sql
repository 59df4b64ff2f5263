-- Daily output of each plant over first arrivals of readings.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (
             PARTITION BY ts_ms, location, panel_id, plant_id, panel_voltage, panel_current, panel_temperature
             ORDER BY arrival_seq) AS rn FROM panel_readings) WHERE rn = 1 AND location IS NOT NULL),
     v AS (SELECT *, CASE WHEN NOT isnan(panel_voltage) AND NOT isnan(panel_current)
                          THEN panel_voltage * panel_current END AS p FROM d)
SELECT location, plant_id, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS day,
       count(*) AS reports, count(DISTINCT panel_id) AS panels_reporting,
       avg(p) AS avg_power_w, max(p) AS peak_power_w
FROM v GROUP BY 1, 2, 3
