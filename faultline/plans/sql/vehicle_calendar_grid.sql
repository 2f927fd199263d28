SELECT g.vin, g.calendar_day, CAST(DATE '2021-12-31' - g.calendar_day AS DATE) AS day_date, s.m AS max_day
FROM grid g JOIN svc s USING (vin)
