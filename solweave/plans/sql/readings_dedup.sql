-- First arrival of each distinct reading payload.
SELECT arrival_seq, record_ts, msg_key, ts_ms, location, panel_id, plant_id,
       panel_voltage, panel_current, panel_temperature
FROM (SELECT *, row_number() OVER (
        PARTITION BY ts_ms, location, panel_id, plant_id, panel_voltage, panel_current, panel_temperature
        ORDER BY arrival_seq) AS rn
      FROM panel_readings)
WHERE rn = 1
