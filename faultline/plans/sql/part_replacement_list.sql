-- after claims_parsed
SELECT claim_job_id, vin, claim_type AS dataset, reg_date, paid_usd FROM claims
WHERE reg_date BETWEEN DATE '2014-12-31' AND DATE '2021-12-31' AND paid_usd > 1000
