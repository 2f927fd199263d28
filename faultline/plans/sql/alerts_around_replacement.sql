, replaced AS (
  SELECT * FROM (
    SELECT claim_job_id, claim_type, vin,
           CAST(coalesce(try_strptime(claim_reg_date, '%m/%d/%Y'), try_strptime(claim_reg_date, '%Y-%m-%d')) AS DATE) AS reg_date,
           try_cast(regexp_extract(replace(tot_claim_payment_usd, ',', '.'), '^[^\s]*') AS DOUBLE) AS paid_usd,
           row_number() OVER (PARTITION BY claim_job_id ORDER BY
             try_cast(regexp_extract(replace(tot_claim_payment_usd, ',', '.'), '^[^\s]*') AS DOUBLE) DESC NULLS LAST) AS rn
    FROM warranty_claims)
  WHERE rn = 1 AND reg_date IS NOT NULL AND paid_usd > 1000
)
SELECT r.claim_job_id, d.dtc, r.claim_type, r.vin, r.reg_date,
       count(a.ts) FILTER (a.ts < r.reg_date) AS alerts_before,
       count(a.ts) FILTER (a.ts >= r.reg_date + INTERVAL 1 DAY) AS alerts_after,
       CAST(max(date_diff('day', CAST(a.ts AS DATE), r.reg_date)) FILTER (a.ts < r.reg_date) AS INTEGER) AS lead_days
FROM replaced r CROSS JOIN dtc_codes d
LEFT JOIN alerts a ON a.vin = r.vin AND a.dtc = d.dtc AND a.status IN ('Y', 'I')
  AND a.ts >= r.reg_date - INTERVAL 30 DAY AND a.ts < r.reg_date + INTERVAL 31 DAY
GROUP BY r.claim_job_id, d.dtc, r.claim_type, r.vin, r.reg_date
