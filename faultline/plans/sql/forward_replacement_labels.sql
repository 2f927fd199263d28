, repl AS (
  SELECT DISTINCT vin, date_diff('day', d, DATE '2021-12-31') AS c FROM (
    SELECT vin, CAST(coalesce(try_strptime(claim_reg_date, '%m/%d/%Y'), try_strptime(claim_reg_date, '%Y-%m-%d')) AS DATE) AS d,
           try_cast(regexp_extract(replace(tot_claim_payment_usd, ',', '.'), '^[^\s]*') AS DOUBLE) AS paid
    FROM warranty_claims) WHERE d IS NOT NULL AND paid > 1000
)
SELECT g.vin, g.calendar_day,
  CAST(coalesce(max(CASE WHEN r.c BETWEEN g.calendar_day - 29 AND g.calendar_day THEN 1 ELSE 0 END), 0) AS INTEGER) AS next_30,
  CAST(coalesce(max(CASE WHEN r.c BETWEEN g.calendar_day - 44 AND g.calendar_day - 15 THEN 1 ELSE 0 END), 0) AS INTEGER) AS next_15_44
FROM grid g LEFT JOIN repl r ON r.vin = g.vin
GROUP BY g.vin, g.calendar_day
