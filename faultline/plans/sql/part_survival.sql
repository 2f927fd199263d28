-- after claims_parsed
, fleet AS (SELECT vin, ins_date FROM svc WHERE ins_date <= DATE '2021-12-31'),
renewed AS (
  SELECT DISTINCT c.vin, c.claim_type, c.reg_date FROM claims c JOIN fleet f ON f.vin = c.vin
  WHERE c.paid_usd > 1000 AND c.reg_date > f.ins_date AND c.reg_date <= DATE '2021-12-31'
),
parts AS (
  SELECT vin, claim_type, ins_date AS fitted, 'factory' AS origin FROM fleet CROSS JOIN (SELECT DISTINCT claim_type FROM warranty_claims)
  UNION ALL SELECT vin, claim_type, reg_date, 'replacement' FROM renewed
),
lives AS (
  SELECT p.claim_type, p.origin, p.fitted, min(r.reg_date) AS ended
  FROM parts p LEFT JOIN renewed r ON r.vin = p.vin AND r.claim_type = p.claim_type AND r.reg_date > p.fitted
  GROUP BY p.vin, p.claim_type, p.origin, p.fitted
),
aged AS (SELECT claim_type, origin, date_diff('day', fitted, coalesce(ended, DATE '2021-12-31')) AS age, ended IS NOT NULL AS replaced FROM lives),
steps AS (
  SELECT e.claim_type, e.origin, e.age, e.replaced, (SELECT count(*) FROM aged a WHERE a.claim_type = e.claim_type AND a.origin = e.origin AND a.age >= e.age) AS at_risk
  FROM (SELECT claim_type, origin, age, count(*) AS replaced FROM aged WHERE replaced GROUP BY ALL) e
)
SELECT claim_type, origin, age, at_risk, replaced,
       product(1 - replaced / at_risk) OVER (PARTITION BY claim_type, origin ORDER BY age) AS survival
FROM steps
