WITH v AS (
  SELECT vin FROM fault_events UNION SELECT vin FROM warranty_claims
  UNION SELECT vin FROM vehicle_population UNION SELECT vin FROM progress_ledger
)
SELECT vin, upper(trim(vin)) AS norm,
       regexp_full_match(upper(trim(vin)), '[A-HJ-NPR-Z0-9]{17}') AS valid,
       CASE WHEN length(vin) >= 17 AND length(regexp_replace(vin, '\s[0-9]$', '')) = 17
            THEN regexp_replace(vin, '\s[0-9]$', '') END AS repaired
FROM v WHERE vin IS NOT NULL
