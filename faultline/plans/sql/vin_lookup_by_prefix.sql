WITH f AS (
  SELECT 'fault' AS source, vin, count(*) AS rows, min(fault_date_time) AS first_text
  FROM fault_events WHERE starts_with(vin, 'ZR9') GROUP BY vin
), c AS (
  SELECT 'claim' AS source, vin, count(*) AS rows, min(claim_reg_date) AS first_text
  FROM warranty_claims WHERE starts_with(vin, 'ZR9') GROUP BY vin
)
SELECT * FROM f UNION ALL SELECT * FROM c
