-- after claims_parsed
SELECT claim_job_id, vin, CAST(d AS INTEGER) AS calendar_day, CAST(d - days_back AS INTEGER) AS "offset"
FROM (SELECT *, unnest(range(days_back, least(days_back + 30, m - 1) + 1)) AS d FROM matched)
