SELECT vin, calendar_day,
  CASE WHEN row_number() OVER (PARTITION BY vin ORDER BY md5(vin || ':' || calendar_day || ':42'), calendar_day)
            <= round_even(0.8 * count(*) OVER (PARTITION BY vin), 0) THEN 'sample' ELSE 'rest' END AS part
FROM grid
