-- Published keys shared by different panels.
SELECT msg_key, count(DISTINCT (location, plant_id, panel_id)) AS panels, count(*) AS readings
FROM panel_readings WHERE msg_key IS NOT NULL
GROUP BY msg_key HAVING count(DISTINCT (location, plant_id, panel_id)) >= 2
