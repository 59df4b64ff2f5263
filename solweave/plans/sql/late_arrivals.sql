-- Readings later than 300 s on the log, per location and UTC day.
SELECT location, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS day,
       count(*) AS readings,
       count(*) FILTER (WHERE epoch_us(record_ts) // 1000 - ts_ms > 300000) AS late,
       max(epoch_us(record_ts) // 1000 - ts_ms) AS max_lag_ms
FROM panel_readings GROUP BY 1, 2
