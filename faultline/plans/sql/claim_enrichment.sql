-- after claims_parsed
SELECT c.claim_job_id, c.vin, c.claim_type, c.reg_date, c.paid_usd, c.paid_usd > 1000 AS part_repl,
       CAST(date_diff('day', c.reg_date, DATE '2021-12-31') AS INTEGER) AS days_back, s.side
FROM claims c JOIN sides s ON s.vin = c.vin
