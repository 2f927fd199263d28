WITH known AS (SELECT DISTINCT vin FROM vehicle_population),
ids AS (
  SELECT vin FROM fault_events UNION SELECT vin FROM warranty_claims
),
unknown AS (SELECT vin FROM ids WHERE vin NOT IN ('', 'NA') AND vin NOT IN (SELECT vin FROM known)),
near AS (
  SELECT u.vin AS raw_vin, k.vin, levenshtein(upper(trim(u.vin, ' ')), upper(trim(k.vin, ' '))) AS distance
  FROM unknown u CROSS JOIN known k
),
closest AS (
  SELECT raw_vin, distance, count(*) AS candidates, min(vin) AS vin FROM near n
  WHERE distance <= 2 AND distance = (SELECT min(distance) FROM near m WHERE m.raw_vin = n.raw_vin)
  GROUP BY raw_vin, distance
)
SELECT u.vin AS raw_vin, CASE WHEN c.candidates = 1 THEN c.vin END AS vin, c.distance, coalesce(c.candidates, 0) AS candidates,
       (SELECT count(*) FROM fault_events f WHERE f.vin = u.vin) AS alerts,
       (SELECT count(DISTINCT claim_job_id) FROM warranty_claims w WHERE w.vin = u.vin) AS claims
FROM unknown u LEFT JOIN closest c ON c.raw_vin = u.vin
