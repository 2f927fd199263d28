-- after vehicles_dedup
, tab AS (
  SELECT option, category, CAST(row_number() OVER (PARTITION BY option ORDER BY category) - 1 AS INTEGER) AS idx,
         CAST(count(*) OVER (PARTITION BY option) AS INTEGER) AS n_cat
  FROM (SELECT DISTINCT option, category FROM cats)
)
SELECT c.vin, c.option, c.category, t.idx, t.n_cat FROM cats c JOIN tab t USING (option, category)
