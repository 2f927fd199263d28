, cand AS (
  SELECT vin, CASE WHEN calculation = 'UP' THEN 0 ELSE 1 END AS priority FROM progress_ledger WHERE calculation IN ('UP', 'NF')
  UNION ALL
  SELECT DISTINCT p.vin, 1 FROM vehicle_population p WHERE NOT EXISTS (SELECT 1 FROM progress_ledger l WHERE l.vin = p.vin)
), chosen AS (
  SELECT vin FROM (SELECT vin, row_number() OVER (ORDER BY priority, md5(vin || ':42'), vin) AS rk FROM cand) WHERE rk <= 50
), done AS (
  SELECT c.vin, CAST(greatest(coalesce(s.m, 2557) - 1, 0) AS INTEGER) AS new_total FROM chosen c LEFT JOIN svc s ON s.vin = c.vin
)
SELECT coalesce(l.vin, d.vin) AS vin,
       CAST(CASE WHEN d.vin IS NOT NULL THEN d.new_total ELSE l.total_rows END AS INTEGER) AS total_rows,
       CASE WHEN d.vin IS NOT NULL THEN 'FN' ELSE l.calculation END AS calculation
FROM progress_ledger l FULL OUTER JOIN done d ON d.vin = l.vin
