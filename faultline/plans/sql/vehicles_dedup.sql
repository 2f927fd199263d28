-- One row per vin (smallest parsed in-service date, NULL last, then smallest date text) and its
-- options long, NULL and '' merged into the category '' (shared prefix of the option queries).
WITH veh AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vin ORDER BY
      CAST(coalesce(try_strptime(ins_date, '%Y-%m-%d'), try_strptime(ins_date, '%m/%d/%Y')) AS DATE) ASC NULLS LAST,
      ins_date ASC NULLS LAST) AS rn
    FROM vehicle_population) WHERE rn = 1
),
long AS (
  SELECT vin, option, CASE WHEN value = '' THEN NULL ELSE value END AS value
  FROM (SELECT vin, COLUMNS('^kola_') FROM veh) UNPIVOT INCLUDE NULLS (value FOR option IN (COLUMNS('^kola_')))
),
cats AS (SELECT vin, option, coalesce(value, '') AS category FROM long)
