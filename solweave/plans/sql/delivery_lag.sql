-- Daily delivery delay per source with exact nearest-rank percentiles.
WITH l AS (SELECT 'sensors' AS source, epoch_us(record_ts) // 1000 - ts_ms AS lag_ms,
                  DATE '1970-01-01' + CAST(floor((epoch_us(record_ts) // 1000) / 86400000) AS INTEGER) AS day
           FROM panel_readings
           UNION ALL
           SELECT 'weather', epoch_us(record_ts) // 1000 - ts_ms,
                  DATE '1970-01-01' + CAST(floor((epoch_us(record_ts) // 1000) / 86400000) AS INTEGER)
           FROM weather_obs),
     r AS (SELECT *, row_number() OVER (PARTITION BY source, day ORDER BY lag_ms) AS rk,
                  count(*) OVER (PARTITION BY source, day) AS n FROM l)
SELECT source, day, any_value(n) AS records,
       max(lag_ms) FILTER (WHERE rk = CAST(ceil(n * 50 / 100.0) AS BIGINT)) AS p50_lag_ms,
       max(lag_ms) FILTER (WHERE rk = CAST(ceil(n * 99 / 100.0) AS BIGINT)) AS p99_lag_ms,
       max(lag_ms) AS max_lag_ms
FROM r GROUP BY source, day
