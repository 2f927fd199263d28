-- after vehicles_dedup
, alerting AS (
  SELECT DISTINCT vin FROM fault_events
  WHERE row_id IS NOT NULL AND message_id NOT IN ('', 'NA') AND fault_status = 'Y' AND length(vin) >= 17
    AND CASE WHEN dtc = '38' THEN try_strptime(fault_date_time, '%m/%d/%Y %H:%M')
             ELSE coalesce(try_strptime(fault_date_time, '%Y-%m-%d %H:%M:%S'),
                           try_strptime(fault_date_time, '%Y-%m-%d %H:%M:%S.%f')) END IS NOT NULL
),
claims AS (
  SELECT vin, paid, row_number() OVER (PARTITION BY claim_job_id ORDER BY paid DESC NULLS LAST) AS rn
  FROM (SELECT *, try_cast(regexp_extract(replace(tot_claim_payment_usd, ',', '.'), '^[^\s]*') AS DOUBLE) AS paid FROM warranty_claims)
),
replaced AS (SELECT DISTINCT vin FROM claims WHERE rn = 1 AND paid > 1000),
counts AS (
  SELECT option, category AS value, count(*) AS vehicles, count(a.vin) AS alerting, count(r.vin) AS replaced
  FROM cats c LEFT JOIN alerting a ON a.vin = c.vin LEFT JOIN replaced r ON r.vin = c.vin
  GROUP BY option, category
)
SELECT *,
       (alerting / vehicles) / nullif(sum(alerting) OVER fleet / sum(vehicles) OVER fleet, 0) AS alert_lift,
       (replaced / vehicles) / nullif(sum(replaced) OVER fleet / sum(vehicles) OVER fleet, 0) AS replaced_lift
FROM counts WINDOW fleet AS (PARTITION BY option)
