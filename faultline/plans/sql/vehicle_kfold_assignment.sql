WITH v AS (SELECT DISTINCT vin FROM vehicle_population)
SELECT vin, CAST(CAST(('0x' || substr(md5(vin), 1, 8)) AS UBIGINT) % 10 AS INTEGER) AS fold FROM v
