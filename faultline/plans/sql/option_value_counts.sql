-- after vehicles_dedup
SELECT option, category AS value, count(*) AS vehicles, count(*) / (SELECT count(*) FROM veh) AS share
FROM cats GROUP BY option, category
