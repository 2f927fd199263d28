SELECT vin, calendar_day,
  CASE WHEN row_number() OVER (ORDER BY vin, calendar_day) <= ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS side
FROM grid
