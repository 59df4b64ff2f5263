-- Hourly mean weather per place, over first arrivals, nulls skipped.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (
             PARTITION BY ts_ms, location_name, location_temperature, location_humidity,
                          location_pressure, location_cloudiness ORDER BY arrival_seq) AS rn
           FROM weather_obs) WHERE rn = 1 AND location_name IS NOT NULL)
SELECT location_name, epoch_ms(ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000) AS hour,
       count(*) AS observations, avg(CAST(location_temperature AS DOUBLE)) AS avg_temperature,
       avg(location_humidity) AS avg_humidity, avg(location_pressure) AS avg_pressure,
       avg(location_cloudiness) AS avg_cloudiness
FROM d GROUP BY 1, 2
