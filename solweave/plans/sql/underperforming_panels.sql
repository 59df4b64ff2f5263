-- Panel-days under 0.8 of their plant's mean of panel means, plants with at least 3 panels that day.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (
             PARTITION BY ts_ms, location, panel_id, plant_id, panel_voltage, panel_current, panel_temperature
             ORDER BY arrival_seq) AS rn FROM panel_readings)
           WHERE rn = 1 AND location IS NOT NULL AND panel_voltage IS NOT NULL AND NOT isnan(panel_voltage)),
     pd AS (SELECT location, plant_id, panel_id, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS day,
                   avg(panel_voltage) AS panel_mean_v FROM d GROUP BY 1, 2, 3, 4),
     pl AS (SELECT *, avg(panel_mean_v) OVER (PARTITION BY location, plant_id, day) AS plant_mean_v,
                   count(*) OVER (PARTITION BY location, plant_id, day) AS n FROM pd)
SELECT location, plant_id, panel_id, day, panel_mean_v, plant_mean_v, panel_mean_v / plant_mean_v AS ratio
FROM pl WHERE n >= 3 AND panel_mean_v / plant_mean_v < 0.8
