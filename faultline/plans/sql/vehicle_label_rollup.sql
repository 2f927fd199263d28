, repl AS (
  SELECT DISTINCT vin, date_diff('day', d, DATE '2021-12-31') AS c FROM (
    SELECT vin, CAST(coalesce(try_strptime(claim_reg_date, '%m/%d/%Y'), try_strptime(claim_reg_date, '%Y-%m-%d')) AS DATE) AS d,
           try_cast(regexp_extract(replace(tot_claim_payment_usd, ',', '.'), '^[^\s]*') AS DOUBLE) AS paid
    FROM warranty_claims) WHERE d IS NOT NULL AND paid > 1000
), labels AS (
  SELECT g.vin, g.calendar_day,
    coalesce(max(CASE WHEN r.c BETWEEN g.calendar_day AND g.calendar_day + 15 THEN 1 ELSE 0 END), 0) AS label_1,
    coalesce(max(CASE WHEN r.c BETWEEN g.calendar_day + 15 AND g.calendar_day + 30 THEN 1 ELSE 0 END), 0) AS label_2
  FROM grid g LEFT JOIN repl r ON r.vin = g.vin GROUP BY g.vin, g.calendar_day
), veh AS (
  SELECT vin, engine_size, veh_type FROM (
    SELECT *, row_number() OVER (PARTITION BY vin ORDER BY
      CAST(coalesce(try_strptime(ins_date, '%Y-%m-%d'), try_strptime(ins_date, '%m/%d/%Y')) AS DATE) ASC NULLS LAST,
      ins_date ASC NULLS LAST) AS rn
    FROM vehicle_population) WHERE rn = 1
)
SELECT l.vin, v.engine_size, v.veh_type,
  CAST(max(label_1) AS INTEGER) AS any_1, CAST(max(label_2) AS INTEGER) AS any_2,
  CAST(max(1 - label_1) AS INTEGER) AS zero_1, CAST(max(1 - label_2) AS INTEGER) AS zero_2
FROM labels l LEFT JOIN veh v USING (vin) GROUP BY l.vin, v.engine_size, v.veh_type
