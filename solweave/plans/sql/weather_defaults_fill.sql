-- Observations with omitted measures set to their record default 0.
SELECT arrival_seq, record_ts, msg_key, ts_ms, location_name,
       CAST(coalesce(location_temperature, 0) AS FLOAT) AS location_temperature,
       CAST(coalesce(location_humidity, 0) AS INTEGER) AS location_humidity,
       CAST(coalesce(location_pressure, 0) AS INTEGER) AS location_pressure,
       CAST(coalesce(location_cloudiness, 0) AS INTEGER) AS location_cloudiness
FROM weather_obs
