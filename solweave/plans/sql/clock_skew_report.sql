-- Delay from reading time to record time per plant: exact median, negative share, maximum.
WITH l AS (SELECT location, plant_id, epoch_us(record_ts) // 1000 - ts_ms AS lag_ms
           FROM panel_readings WHERE location IS NOT NULL),
     r AS (SELECT *, row_number() OVER (PARTITION BY location, plant_id ORDER BY lag_ms) AS rk,
                  count(*) OVER (PARTITION BY location, plant_id) AS n FROM l)
SELECT location, plant_id, any_value(n) AS readings,
       max(lag_ms) FILTER (WHERE rk = CAST(ceil(n / 2.0) AS BIGINT)) AS median_lag_ms,
       (count(*) FILTER (WHERE lag_ms < 0)) / count(*) AS negative_share,
       max(lag_ms) AS max_lag_ms
FROM r GROUP BY location, plant_id
