, cells AS (
  SELECT vin, CAST(unnest(range(0, total_rows + 1)) AS INTEGER) AS calendar_day
  FROM progress_ledger WHERE total_rows IS NOT NULL AND total_rows >= 0
)
SELECT c.vin, c.calendar_day FROM cells c JOIN svc s ON s.vin = c.vin
WHERE c.calendar_day <= CASE WHEN s.ins_date IS NULL THEN 2557 ELSE greatest(date_diff('day', s.ins_date, DATE '2021-12-31'), 0) END
  AND c.calendar_day <= 2557
