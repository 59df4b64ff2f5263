-- Payloads carried by two or more reading rows.
SELECT ts_ms, location, panel_id, plant_id, panel_voltage, panel_current, panel_temperature,
       count(*) AS copies, count(DISTINCT arrival_seq) AS arrivals,
       min(record_ts) AS first_record_ts, max(record_ts) AS last_record_ts
FROM panel_readings
GROUP BY ts_ms, location, panel_id, plant_id, panel_voltage, panel_current, panel_temperature
HAVING count(*) >= 2
