, result AS (SELECT vin, max(calendar_day) AS max_day FROM grid GROUP BY vin)
SELECT * FROM (
  SELECT l.vin, CAST(coalesce(r.max_day, 0) AS INTEGER) AS total_rows, l.calculation
  FROM progress_ledger l LEFT JOIN result r ON r.vin = l.vin
) WHERE total_rows <> 0
