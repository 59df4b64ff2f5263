-- Hourly performance of each panel over first arrivals of readings.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (
             PARTITION BY ts_ms, location, panel_id, plant_id, panel_voltage, panel_current, panel_temperature
             ORDER BY arrival_seq) AS rn FROM panel_readings) WHERE rn = 1 AND location IS NOT NULL),
     v AS (SELECT *, CASE WHEN NOT isnan(panel_voltage) THEN panel_voltage END AS v,
                     CASE WHEN NOT isnan(panel_current) THEN panel_current END AS i,
                     CASE WHEN NOT isnan(panel_temperature) THEN panel_temperature END AS t
           FROM d)
SELECT location, plant_id, panel_id, epoch_ms(ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000) AS hour,
       count(*) AS reports, avg(v) AS avg_voltage, avg(i) AS avg_current, avg(v * i) AS avg_power_w,
       max(t) AS max_temperature
FROM v GROUP BY 1, 2, 3, 4
