-- after vehicles_dedup
, sides AS (
  SELECT vin, CASE WHEN row_number() OVER (ORDER BY md5(vin || ':42'), vin) <= ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS side
  FROM veh
), n_opt AS (SELECT count(DISTINCT option) AS n FROM cats),
sim AS (
  SELECT a.vin AS test_vin, b.vin AS train_vin, count(*) FILTER (WHERE a.category = b.category) / (SELECT n FROM n_opt) AS similarity
  FROM cats a JOIN sides sa ON sa.vin = a.vin AND sa.side = 'test'
  JOIN cats b ON b.option = a.option JOIN sides sb ON sb.vin = b.vin AND sb.side = 'train'
  GROUP BY a.vin, b.vin
)
SELECT test_vin, CAST(rank AS INTEGER) AS rank, train_vin, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY test_vin ORDER BY similarity DESC, train_vin) AS rank FROM sim
) WHERE rank <= 10
