, n AS (
  SELECT vin, count(*) AS claims FROM warranty_claims
  WHERE CAST(coalesce(try_strptime(claim_reg_date, '%m/%d/%Y'), try_strptime(claim_reg_date, '%Y-%m-%d')) AS DATE)
        > DATE '2016-01-01'
    AND CAST(coalesce(try_strptime(claim_reg_date, '%m/%d/%Y'), try_strptime(claim_reg_date, '%Y-%m-%d')) AS DATE)
        < DATE '2021-12-31'
  GROUP BY vin
)
SELECT s.vin, coalesce(n.claims, 0) AS claims, CASE WHEN coalesce(n.claims, 0) > 0 THEN 'YES' ELSE 'NO' END AS answer
FROM svc s LEFT JOIN n USING (vin)
