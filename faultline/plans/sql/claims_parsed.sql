-- Distinct claims with parsed date and payment (shared prefix of the claim queries).
WITH claims AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT claim_job_id, claim_type, vin,
           CAST(coalesce(try_strptime(claim_reg_date, '%m/%d/%Y'), try_strptime(claim_reg_date, '%Y-%m-%d')) AS DATE) AS reg_date,
           try_cast(regexp_extract(replace(tot_claim_payment_usd, ',', '.'), '^[^\s]*') AS DOUBLE) AS paid_usd,
           try_cast(regexp_extract(replace(tot_labor_hours, ',', '.'), '^[^\s]*') AS DOUBLE) AS labor_hours,
           row_number() OVER (PARTITION BY claim_job_id ORDER BY
             try_cast(regexp_extract(replace(tot_claim_payment_usd, ',', '.'), '^[^\s]*') AS DOUBLE) DESC NULLS LAST) AS rn
    FROM warranty_claims) WHERE rn = 1
),
svc AS (
  SELECT vin, ins_date,
         CASE WHEN ins_date IS NULL THEN 2557
              ELSE least(greatest(date_diff('day', ins_date, DATE '2021-12-31'), 0), 2557) END AS m
  FROM (SELECT vin, min(CAST(coalesce(try_strptime(ins_date, '%Y-%m-%d'), try_strptime(ins_date, '%m/%d/%Y')) AS DATE)) AS ins_date
        FROM vehicle_population GROUP BY vin)
),
sides AS (
  SELECT vin, CASE WHEN row_number() OVER (ORDER BY md5(vin || ':42'), vin) <= ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS side
  FROM (SELECT DISTINCT vin FROM vehicle_population)
),
matched AS (
  SELECT c.claim_job_id, c.vin, c.claim_type, date_diff('day', c.reg_date, DATE '2021-12-31') AS days_back, s.m
  FROM claims c JOIN svc s ON s.vin = c.vin
  WHERE c.reg_date IS NOT NULL
    AND date_diff('day', c.reg_date, DATE '2021-12-31') BETWEEN 0 AND s.m - 1
)
