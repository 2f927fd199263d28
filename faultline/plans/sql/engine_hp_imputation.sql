WITH veh AS (
  SELECT vin, try_cast(replace(engine_hp, ',', '.') AS DOUBLE) AS hp FROM (
    SELECT *, row_number() OVER (PARTITION BY vin ORDER BY
      CAST(coalesce(try_strptime(ins_date, '%Y-%m-%d'), try_strptime(ins_date, '%m/%d/%Y')) AS DATE) ASC NULLS LAST,
      ins_date ASC NULLS LAST) AS rn
    FROM vehicle_population) WHERE rn = 1
)
SELECT vin, hp, coalesce(hp, avg(hp) OVER ()) AS hp_filled, hp IS NULL AS imputed FROM veh
