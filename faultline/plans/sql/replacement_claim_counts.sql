-- after claims_parsed
SELECT vin, count(*) FILTER (WHERE paid_usd > 1000) AS replaced,
       count(*) FILTER (WHERE paid_usd IS NULL OR paid_usd <= 1000) AS not_replaced
FROM claims WHERE reg_date BETWEEN DATE '2014-12-31' AND DATE '2021-12-31' AND vin IS NOT NULL
GROUP BY vin
