-- after claims_parsed
SELECT claim_job_id, claim_type, vin, reg_date, paid_usd, labor_hours, paid_usd > 1000 AS part_repl FROM claims
