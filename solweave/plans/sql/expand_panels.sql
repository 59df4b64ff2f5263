-- One row per panel of each valid registry line.
WITH s AS (SELECT line_id, regexp_replace(regexp_replace(line, '[\r\n \t]+$', ''), ',$', '') AS x FROM plant_lines),
     p AS (SELECT line_id, string_split(x, ',') AS f FROM s),
     t AS (SELECT line_id, len(f) AS n,
                  regexp_replace(f[1], '^[ \t]+|[ \t]+$', '', 'g') AS loc,
                  regexp_replace(f[2], '^[ \t]+|[ \t]+$', '', 'g') AS plant,
                  regexp_replace(f[3], '^[ \t]+|[ \t]+$', '', 'g') AS panels,
                  regexp_replace(f[4], '^[ \t]+|[ \t]+$', '', 'g') AS period
           FROM p),
     c AS (SELECT line_id, loc, plant,
                  CASE WHEN regexp_full_match(panels, '-?[0-9]+') THEN TRY_CAST(panels AS INTEGER) END AS pn,
                  CASE WHEN regexp_full_match(period, '[0-9]+') THEN TRY_CAST(period AS BIGINT) END AS pm, n
           FROM t),
     e AS (SELECT *, CASE WHEN n <> 4 THEN 'expected 4 fields' WHEN loc = '' THEN 'empty location'
                          WHEN plant = '' THEN 'empty plant_id' WHEN pn IS NULL THEN 'panel_number is not an INT'
                          WHEN pm IS NULL THEN 'message_period_ms is not a BIGINT'
                          WHEN pm <= 0 THEN 'message_period_ms is not positive' END AS error FROM c),
     reg AS (SELECT line_id, CASE WHEN error IS NULL THEN loc END AS location_name,
                    CASE WHEN error IS NULL THEN plant END AS plant_id,
                    CASE WHEN error IS NULL THEN pn END AS panel_number,
                    CASE WHEN error IS NULL THEN pm END AS message_period_ms, error FROM e),
     valid AS (SELECT * FROM reg WHERE error IS NULL)
SELECT line_id, location_name, plant_id, CAST(i AS VARCHAR) AS panel_id, message_period_ms
FROM valid, range(1, panel_number + 1) AS r(i) WHERE panel_number >= 1
