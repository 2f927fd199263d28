-- after vehicles_dedup
, grp AS (SELECT vin, upper(trim(engine_size)) AS grp FROM veh WHERE engine_size IS NOT NULL AND upper(trim(engine_size)) <> ''),
n_opt AS (SELECT count(DISTINCT option) AS n FROM cats),
pairs AS (
  SELECT a.vin AS v1, b.vin AS v2, sqrt(2.0 * count(*) FILTER (WHERE a.category <> b.category)) AS dist
  FROM cats a JOIN cats b ON a.option = b.option AND a.vin <> b.vin
  WHERE a.vin IN (SELECT vin FROM grp) AND b.vin IN (SELECT vin FROM grp)
  GROUP BY a.vin, b.vin
),
sizes AS (SELECT grp, count(*) AS n FROM grp GROUP BY grp),
per AS (
  SELECT p.v1, g2.grp AS other, sum(p.dist) AS d FROM pairs p JOIN grp g2 ON g2.vin = p.v2 GROUP BY p.v1, g2.grp
),
ab AS (
  SELECT g.vin, g.grp, sz.n,
    (SELECT per.d FROM per WHERE per.v1 = g.vin AND per.other = g.grp) / nullif(sz.n - 1, 0) AS a,
    (SELECT min(per.d / s2.n) FROM per JOIN sizes s2 ON s2.grp = per.other WHERE per.v1 = g.vin AND per.other <> g.grp) AS b
  FROM grp g JOIN sizes sz USING (grp)
)
SELECT grp, count(*) AS vehicles,
  avg(CASE WHEN n = 1 OR b IS NULL THEN 0.0 WHEN greatest(coalesce(a, 0), b) = 0 THEN 0.0
           ELSE (b - coalesce(a, 0)) / greatest(coalesce(a, 0), b) END) AS mean_s
FROM ab GROUP BY grp
