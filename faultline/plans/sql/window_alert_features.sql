, cells AS (
  SELECT g.vin, p.dtc, g.calendar_day, w.win AS "window", p.status, p.ts, p.next_ts, p.road_speed,
         coalesce(CAST(s.ins_date AS TIMESTAMP), TIMESTAMP '2014-12-31') AS start_ts,
         TIMESTAMP '2021-12-31' - to_days(g.calendar_day + 15 * w.win) AS lo_ts,
         TIMESTAMP '2021-12-31' - to_days(g.calendar_day + 15 * (w.win - 1)) AS hi_ts
  FROM grid g JOIN svc s USING (vin) JOIN paired p ON p.vin = g.vin
  CROSS JOIN (VALUES (1), (2)) w(win)
  WHERE p.ts > TIMESTAMP '2021-12-31' - to_days(g.calendar_day + 15 * w.win)
    AND p.ts < TIMESTAMP '2021-12-31' - to_days(g.calendar_day + 15 * (w.win - 1))
)
SELECT vin, dtc, calendar_day, "window",
  CAST(count(*) FILTER (WHERE status = 'Y') AS INTEGER) AS f1,
  CAST(count(*) FILTER (WHERE status = 'I') AS INTEGER) AS f2,
  CAST(coalesce(sum(date_diff('second', ts, next_ts)) FILTER (WHERE status = 'Y' AND next_ts < hi_ts AND ts >= start_ts), 0) AS BIGINT) AS f3,
  CAST(coalesce(sum(date_diff('second', ts, next_ts)) FILTER (WHERE status = 'I' AND next_ts < hi_ts AND ts >= start_ts), 0) AS BIGINT) AS f4,
  coalesce(avg(date_diff('second', ts, next_ts)) FILTER (WHERE status = 'Y' AND next_ts < hi_ts AND ts >= start_ts), 0.0) AS f5,
  coalesce(avg(date_diff('second', ts, next_ts)) FILTER (WHERE status = 'I' AND next_ts < hi_ts AND ts >= start_ts), 0.0) AS f6,
  CAST(count(*) FILTER (WHERE status = 'Y' AND road_speed = 0) AS INTEGER) AS f7,
  CAST(count(*) FILTER (WHERE status = 'I' AND road_speed = 0) AS INTEGER) AS f8
FROM cells GROUP BY vin, dtc, calendar_day, "window"
