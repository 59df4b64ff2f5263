-- Match statistics of the join for each bucket period of the sweep.
WITH p(period_s) AS (VALUES (5), (10), (30), (60), (300), (600)),
     r AS (SELECT p.period_s, pr.*, pr.ts_ms - pr.ts_ms % (p.period_s * 1000) AS b,
                  row_number() OVER () AS rid
           FROM panel_readings pr CROSS JOIN p),
     w AS (SELECT p.period_s, wo.*, wo.ts_ms - wo.ts_ms % (p.period_s * 1000) AS b
           FROM weather_obs wo CROSS JOIN p),
     k AS (SELECT r.rid, any_value(r.period_s) AS period_s, count(w.ts_ms) AS matches
           FROM r LEFT JOIN w ON r.period_s = w.period_s AND r.location = w.location_name AND r.b = w.b
            AND abs(epoch_us(r.record_ts) - epoch_us(w.record_ts)) <= 300000000
           GROUP BY r.rid)
SELECT CAST(period_s AS INTEGER) AS period_s, count(*) AS readings,
       count(*) FILTER (WHERE matches >= 1) AS matched,
       count(*) FILTER (WHERE matches >= 2) AS multi_matched,
       sum(greatest(matches, 1)) AS output_rows
FROM k GROUP BY period_s
