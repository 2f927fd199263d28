WITH m AS (
  SELECT DISTINCT upper(trim(vin)) AS k FROM vehicle_population
  WHERE regexp_full_match(upper(trim(vin)), '[A-HJ-NPR-Z0-9]{17}')
), f AS (
  SELECT upper(trim(vin)) AS k, count(*) AS faults FROM fault_events
  WHERE regexp_full_match(upper(trim(vin)), '[A-HJ-NPR-Z0-9]{17}') GROUP BY 1
), c AS (
  SELECT upper(trim(vin)) AS k, count(DISTINCT claim_job_id) AS claims FROM warranty_claims
  WHERE regexp_full_match(upper(trim(vin)), '[A-HJ-NPR-Z0-9]{17}') GROUP BY 1
), keys AS (SELECT k FROM m UNION SELECT k FROM f UNION SELECT k FROM c)
SELECT keys.k AS vin, m.k IS NOT NULL AS in_master, f.k IS NOT NULL AS in_faults, c.k IS NOT NULL AS in_claims,
       coalesce(f.faults, 0) AS faults, coalesce(c.claims, 0) AS claims
FROM keys LEFT JOIN m ON m.k = keys.k LEFT JOIN f ON f.k = keys.k LEFT JOIN c ON c.k = keys.k
