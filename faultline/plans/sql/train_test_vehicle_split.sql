WITH v AS (SELECT DISTINCT vin FROM vehicle_population)
SELECT vin, CASE WHEN row_number() OVER (ORDER BY md5(vin || ':42'), vin) <= ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS side
FROM v
