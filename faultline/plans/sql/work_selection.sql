WITH cand AS (
  SELECT vin, CASE WHEN calculation = 'UP' THEN 0 ELSE 1 END AS priority, coalesce(CAST(total_rows AS INTEGER), 0) AS start_day
  FROM progress_ledger WHERE calculation IN ('UP', 'NF')
  UNION ALL
  SELECT DISTINCT p.vin, 1, 0 FROM vehicle_population p
  WHERE NOT EXISTS (SELECT 1 FROM progress_ledger l WHERE l.vin = p.vin)
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY priority, md5(vin || ':42'), vin) AS INTEGER) AS rank, vin,
         CAST(priority AS INTEGER) AS priority, CAST(start_day AS INTEGER) AS start_day
  FROM cand
) WHERE rank <= 50
