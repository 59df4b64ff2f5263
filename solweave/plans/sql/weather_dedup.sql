-- First arrival of each distinct weather record.
SELECT arrival_seq, record_ts, msg_key, ts_ms, location_name, location_temperature,
       location_humidity, location_pressure, location_cloudiness
FROM (SELECT *, row_number() OVER (
        PARTITION BY ts_ms, location_name, location_temperature, location_humidity,
                     location_pressure, location_cloudiness
        ORDER BY arrival_seq) AS rn
      FROM weather_obs)
WHERE rn = 1
