-- after claims_parsed
SELECT claim_job_id, vin, claim_type, CAST(days_back AS INTEGER) AS days_back FROM matched
