, repaired AS (
  SELECT CASE WHEN length(vin) >= 17 AND length(regexp_replace(vin, '\s[0-9]$', '')) = 17
              THEN regexp_replace(vin, '\s[0-9]$', '') END AS rep, vin, dtc, status
  FROM alerts
)
SELECT rep AS vin, dtc, count(*) AS alerts, count(*) FILTER (WHERE status = 'Y') AS active,
       count(DISTINCT vin) AS raw_ids
FROM repaired WHERE rep IS NOT NULL GROUP BY rep, dtc
