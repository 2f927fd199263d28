, result AS (
  SELECT vin, max(calendar_day) AS max_day FROM grid
  WHERE regexp_full_match(upper(trim(vin)), '[A-HJ-NPR-Z0-9]{17}') GROUP BY vin
), led AS (SELECT vin, CAST(total_rows AS INTEGER) AS total_rows, calculation FROM progress_ledger)
SELECT coalesce(l.vin, r.vin) AS vin,
  CAST(CASE WHEN r.max_day IS NOT NULL AND (l.calculation IS NULL OR l.calculation IN ('NF', 'UP')) THEN r.max_day ELSE l.total_rows END AS INTEGER) AS total_rows,
  CASE WHEN r.max_day IS NOT NULL AND (l.calculation IS NULL OR l.calculation IN ('NF', 'UP')) THEN 'UP' ELSE l.calculation END AS calculation
FROM led l FULL OUTER JOIN result r ON l.vin = r.vin
