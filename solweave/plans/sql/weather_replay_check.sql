-- Each poll's record against the weather history.
WITH j AS (SELECT response_id, fetched_ms, CASE WHEN status BETWEEN 200 AND 299 AND json_valid(body) THEN body::JSON END -> '$.list[0]' AS e FROM weather_polls),
     f AS (SELECT response_id, fetched_ms, e -> '$.name' AS n, e -> '$.main.temp' AS t, e -> '$.main.humidity' AS h,
                  e -> '$.main.pressure' AS p, e -> '$.clouds.all' AS c FROM j),
     num AS (SELECT *, json_type(n) = 'VARCHAR' AND json_type(t) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                       AND list_bool_and([json_type(x) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(x::VARCHAR AS DOUBLE) = floor(TRY_CAST(x::VARCHAR AS DOUBLE))
                                          AND TRY_CAST(x::VARCHAR AS DOUBLE) BETWEEN -2147483648 AND 2147483647 FOR x IN [h, p, c]]) AS ok FROM f),
     r AS (SELECT response_id, CASE WHEN ok THEN n ->> '$' END AS location_name, CASE WHEN ok THEN fetched_ms END AS ts_ms,
                  TRY_CAST(t::VARCHAR AS FLOAT) AS t, TRY_CAST(h::VARCHAR AS DOUBLE) AS h, TRY_CAST(p::VARCHAR AS DOUBLE) AS p, TRY_CAST(c::VARCHAR AS DOUBLE) AS c FROM num)
SELECT response_id, location_name, ts_ms,
       CASE WHEN location_name IS NULL THEN 'failed'
            WHEN EXISTS (SELECT 1 FROM weather_obs w WHERE w.location_name = r.location_name AND w.ts_ms = r.ts_ms
                         AND coalesce(location_temperature, 0) = r.t AND coalesce(location_humidity, 0) = h
                         AND coalesce(location_pressure, 0) = p AND coalesce(location_cloudiness, 0) = c) THEN 'stored'
            WHEN EXISTS (SELECT 1 FROM weather_obs w WHERE w.location_name = r.location_name AND w.ts_ms = r.ts_ms) THEN 'altered'
            ELSE 'lost' END AS outcome
FROM r
