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
, wf AS (
  SELECT vin, dtc, calendar_day, "window",
    count(*) FILTER (WHERE status = 'Y') AS f1,
    count(*) FILTER (WHERE status = 'I') AS f2,
    coalesce(sum(date_diff('second', ts, next_ts)) FILTER (WHERE status = 'Y' AND next_ts < hi_ts AND ts >= start_ts), 0) AS f3,
    coalesce(sum(date_diff('second', ts, next_ts)) FILTER (WHERE status = 'I' AND next_ts < hi_ts AND ts >= start_ts), 0) AS f4,
    coalesce(avg(date_diff('second', ts, next_ts)) FILTER (WHERE status = 'Y' AND next_ts < hi_ts AND ts >= start_ts), 0.0) AS f5,
    coalesce(avg(date_diff('second', ts, next_ts)) FILTER (WHERE status = 'I' AND next_ts < hi_ts AND ts >= start_ts), 0.0) AS f6,
    count(*) FILTER (WHERE status = 'Y' AND road_speed = 0) AS f7,
    count(*) FILTER (WHERE status = 'I' AND road_speed = 0) AS f8
  FROM cells GROUP BY vin, dtc, calendar_day, "window"
)
SELECT g.vin, g.calendar_day,
  CAST(coalesce(max(f1) FILTER (WHERE dtc = '38' AND "window" = 1), 0) AS INTEGER) AS f_1_38_w1,
  CAST(coalesce(max(f2) FILTER (WHERE dtc = '38' AND "window" = 1), 0) AS INTEGER) AS f_2_38_w1,
  CAST(coalesce(max(f3) FILTER (WHERE dtc = '38' AND "window" = 1), 0) AS BIGINT) AS f_3_38_w1,
  CAST(coalesce(max(f4) FILTER (WHERE dtc = '38' AND "window" = 1), 0) AS BIGINT) AS f_4_38_w1,
  CAST(coalesce(max(f5) FILTER (WHERE dtc = '38' AND "window" = 1), 0.0) AS DOUBLE) AS f_5_38_w1,
  CAST(coalesce(max(f6) FILTER (WHERE dtc = '38' AND "window" = 1), 0.0) AS DOUBLE) AS f_6_38_w1,
  CAST(coalesce(max(f7) FILTER (WHERE dtc = '38' AND "window" = 1), 0) AS INTEGER) AS f_7_38_w1,
  CAST(coalesce(max(f8) FILTER (WHERE dtc = '38' AND "window" = 1), 0) AS INTEGER) AS f_8_38_w1,
  CAST(coalesce(max(f1) FILTER (WHERE dtc = '38' AND "window" = 2), 0) AS INTEGER) AS f_1_38_w2,
  CAST(coalesce(max(f2) FILTER (WHERE dtc = '38' AND "window" = 2), 0) AS INTEGER) AS f_2_38_w2,
  CAST(coalesce(max(f3) FILTER (WHERE dtc = '38' AND "window" = 2), 0) AS BIGINT) AS f_3_38_w2,
  CAST(coalesce(max(f4) FILTER (WHERE dtc = '38' AND "window" = 2), 0) AS BIGINT) AS f_4_38_w2,
  CAST(coalesce(max(f5) FILTER (WHERE dtc = '38' AND "window" = 2), 0.0) AS DOUBLE) AS f_5_38_w2,
  CAST(coalesce(max(f6) FILTER (WHERE dtc = '38' AND "window" = 2), 0.0) AS DOUBLE) AS f_6_38_w2,
  CAST(coalesce(max(f7) FILTER (WHERE dtc = '38' AND "window" = 2), 0) AS INTEGER) AS f_7_38_w2,
  CAST(coalesce(max(f8) FILTER (WHERE dtc = '38' AND "window" = 2), 0) AS INTEGER) AS f_8_38_w2,
  CAST(coalesce(max(f1) FILTER (WHERE dtc = '75' AND "window" = 1), 0) AS INTEGER) AS f_1_75_w1,
  CAST(coalesce(max(f2) FILTER (WHERE dtc = '75' AND "window" = 1), 0) AS INTEGER) AS f_2_75_w1,
  CAST(coalesce(max(f3) FILTER (WHERE dtc = '75' AND "window" = 1), 0) AS BIGINT) AS f_3_75_w1,
  CAST(coalesce(max(f4) FILTER (WHERE dtc = '75' AND "window" = 1), 0) AS BIGINT) AS f_4_75_w1,
  CAST(coalesce(max(f5) FILTER (WHERE dtc = '75' AND "window" = 1), 0.0) AS DOUBLE) AS f_5_75_w1,
  CAST(coalesce(max(f6) FILTER (WHERE dtc = '75' AND "window" = 1), 0.0) AS DOUBLE) AS f_6_75_w1,
  CAST(coalesce(max(f7) FILTER (WHERE dtc = '75' AND "window" = 1), 0) AS INTEGER) AS f_7_75_w1,
  CAST(coalesce(max(f8) FILTER (WHERE dtc = '75' AND "window" = 1), 0) AS INTEGER) AS f_8_75_w1,
  CAST(coalesce(max(f1) FILTER (WHERE dtc = '75' AND "window" = 2), 0) AS INTEGER) AS f_1_75_w2,
  CAST(coalesce(max(f2) FILTER (WHERE dtc = '75' AND "window" = 2), 0) AS INTEGER) AS f_2_75_w2,
  CAST(coalesce(max(f3) FILTER (WHERE dtc = '75' AND "window" = 2), 0) AS BIGINT) AS f_3_75_w2,
  CAST(coalesce(max(f4) FILTER (WHERE dtc = '75' AND "window" = 2), 0) AS BIGINT) AS f_4_75_w2,
  CAST(coalesce(max(f5) FILTER (WHERE dtc = '75' AND "window" = 2), 0.0) AS DOUBLE) AS f_5_75_w2,
  CAST(coalesce(max(f6) FILTER (WHERE dtc = '75' AND "window" = 2), 0.0) AS DOUBLE) AS f_6_75_w2,
  CAST(coalesce(max(f7) FILTER (WHERE dtc = '75' AND "window" = 2), 0) AS INTEGER) AS f_7_75_w2,
  CAST(coalesce(max(f8) FILTER (WHERE dtc = '75' AND "window" = 2), 0) AS INTEGER) AS f_8_75_w2,
  CAST(coalesce(max(f1) FILTER (WHERE dtc = '77' AND "window" = 1), 0) AS INTEGER) AS f_1_77_w1,
  CAST(coalesce(max(f2) FILTER (WHERE dtc = '77' AND "window" = 1), 0) AS INTEGER) AS f_2_77_w1,
  CAST(coalesce(max(f3) FILTER (WHERE dtc = '77' AND "window" = 1), 0) AS BIGINT) AS f_3_77_w1,
  CAST(coalesce(max(f4) FILTER (WHERE dtc = '77' AND "window" = 1), 0) AS BIGINT) AS f_4_77_w1,
  CAST(coalesce(max(f5) FILTER (WHERE dtc = '77' AND "window" = 1), 0.0) AS DOUBLE) AS f_5_77_w1,
  CAST(coalesce(max(f6) FILTER (WHERE dtc = '77' AND "window" = 1), 0.0) AS DOUBLE) AS f_6_77_w1,
  CAST(coalesce(max(f7) FILTER (WHERE dtc = '77' AND "window" = 1), 0) AS INTEGER) AS f_7_77_w1,
  CAST(coalesce(max(f8) FILTER (WHERE dtc = '77' AND "window" = 1), 0) AS INTEGER) AS f_8_77_w1,
  CAST(coalesce(max(f1) FILTER (WHERE dtc = '77' AND "window" = 2), 0) AS INTEGER) AS f_1_77_w2,
  CAST(coalesce(max(f2) FILTER (WHERE dtc = '77' AND "window" = 2), 0) AS INTEGER) AS f_2_77_w2,
  CAST(coalesce(max(f3) FILTER (WHERE dtc = '77' AND "window" = 2), 0) AS BIGINT) AS f_3_77_w2,
  CAST(coalesce(max(f4) FILTER (WHERE dtc = '77' AND "window" = 2), 0) AS BIGINT) AS f_4_77_w2,
  CAST(coalesce(max(f5) FILTER (WHERE dtc = '77' AND "window" = 2), 0.0) AS DOUBLE) AS f_5_77_w2,
  CAST(coalesce(max(f6) FILTER (WHERE dtc = '77' AND "window" = 2), 0.0) AS DOUBLE) AS f_6_77_w2,
  CAST(coalesce(max(f7) FILTER (WHERE dtc = '77' AND "window" = 2), 0) AS INTEGER) AS f_7_77_w2,
  CAST(coalesce(max(f8) FILTER (WHERE dtc = '77' AND "window" = 2), 0) AS INTEGER) AS f_8_77_w2,
  CAST(coalesce(max(f1) FILTER (WHERE dtc = '86' AND "window" = 1), 0) AS INTEGER) AS f_1_86_w1,
  CAST(coalesce(max(f2) FILTER (WHERE dtc = '86' AND "window" = 1), 0) AS INTEGER) AS f_2_86_w1,
  CAST(coalesce(max(f3) FILTER (WHERE dtc = '86' AND "window" = 1), 0) AS BIGINT) AS f_3_86_w1,
  CAST(coalesce(max(f4) FILTER (WHERE dtc = '86' AND "window" = 1), 0) AS BIGINT) AS f_4_86_w1,
  CAST(coalesce(max(f5) FILTER (WHERE dtc = '86' AND "window" = 1), 0.0) AS DOUBLE) AS f_5_86_w1,
  CAST(coalesce(max(f6) FILTER (WHERE dtc = '86' AND "window" = 1), 0.0) AS DOUBLE) AS f_6_86_w1,
  CAST(coalesce(max(f7) FILTER (WHERE dtc = '86' AND "window" = 1), 0) AS INTEGER) AS f_7_86_w1,
  CAST(coalesce(max(f8) FILTER (WHERE dtc = '86' AND "window" = 1), 0) AS INTEGER) AS f_8_86_w1,
  CAST(coalesce(max(f1) FILTER (WHERE dtc = '86' AND "window" = 2), 0) AS INTEGER) AS f_1_86_w2,
  CAST(coalesce(max(f2) FILTER (WHERE dtc = '86' AND "window" = 2), 0) AS INTEGER) AS f_2_86_w2,
  CAST(coalesce(max(f3) FILTER (WHERE dtc = '86' AND "window" = 2), 0) AS BIGINT) AS f_3_86_w2,
  CAST(coalesce(max(f4) FILTER (WHERE dtc = '86' AND "window" = 2), 0) AS BIGINT) AS f_4_86_w2,
  CAST(coalesce(max(f5) FILTER (WHERE dtc = '86' AND "window" = 2), 0.0) AS DOUBLE) AS f_5_86_w2,
  CAST(coalesce(max(f6) FILTER (WHERE dtc = '86' AND "window" = 2), 0.0) AS DOUBLE) AS f_6_86_w2,
  CAST(coalesce(max(f7) FILTER (WHERE dtc = '86' AND "window" = 2), 0) AS INTEGER) AS f_7_86_w2,
  CAST(coalesce(max(f8) FILTER (WHERE dtc = '86' AND "window" = 2), 0) AS INTEGER) AS f_8_86_w2,
  CAST(coalesce(max(f1) FILTER (WHERE dtc = '92' AND "window" = 1), 0) AS INTEGER) AS f_1_92_w1,
  CAST(coalesce(max(f2) FILTER (WHERE dtc = '92' AND "window" = 1), 0) AS INTEGER) AS f_2_92_w1,
  CAST(coalesce(max(f3) FILTER (WHERE dtc = '92' AND "window" = 1), 0) AS BIGINT) AS f_3_92_w1,
  CAST(coalesce(max(f4) FILTER (WHERE dtc = '92' AND "window" = 1), 0) AS BIGINT) AS f_4_92_w1,
  CAST(coalesce(max(f5) FILTER (WHERE dtc = '92' AND "window" = 1), 0.0) AS DOUBLE) AS f_5_92_w1,
  CAST(coalesce(max(f6) FILTER (WHERE dtc = '92' AND "window" = 1), 0.0) AS DOUBLE) AS f_6_92_w1,
  CAST(coalesce(max(f7) FILTER (WHERE dtc = '92' AND "window" = 1), 0) AS INTEGER) AS f_7_92_w1,
  CAST(coalesce(max(f8) FILTER (WHERE dtc = '92' AND "window" = 1), 0) AS INTEGER) AS f_8_92_w1,
  CAST(coalesce(max(f1) FILTER (WHERE dtc = '92' AND "window" = 2), 0) AS INTEGER) AS f_1_92_w2,
  CAST(coalesce(max(f2) FILTER (WHERE dtc = '92' AND "window" = 2), 0) AS INTEGER) AS f_2_92_w2,
  CAST(coalesce(max(f3) FILTER (WHERE dtc = '92' AND "window" = 2), 0) AS BIGINT) AS f_3_92_w2,
  CAST(coalesce(max(f4) FILTER (WHERE dtc = '92' AND "window" = 2), 0) AS BIGINT) AS f_4_92_w2,
  CAST(coalesce(max(f5) FILTER (WHERE dtc = '92' AND "window" = 2), 0.0) AS DOUBLE) AS f_5_92_w2,
  CAST(coalesce(max(f6) FILTER (WHERE dtc = '92' AND "window" = 2), 0.0) AS DOUBLE) AS f_6_92_w2,
  CAST(coalesce(max(f7) FILTER (WHERE dtc = '92' AND "window" = 2), 0) AS INTEGER) AS f_7_92_w2,
  CAST(coalesce(max(f8) FILTER (WHERE dtc = '92' AND "window" = 2), 0) AS INTEGER) AS f_8_92_w2,
  CAST(coalesce(max(f1) FILTER (WHERE dtc = '94' AND "window" = 1), 0) AS INTEGER) AS f_1_94_w1,
  CAST(coalesce(max(f2) FILTER (WHERE dtc = '94' AND "window" = 1), 0) AS INTEGER) AS f_2_94_w1,
  CAST(coalesce(max(f3) FILTER (WHERE dtc = '94' AND "window" = 1), 0) AS BIGINT) AS f_3_94_w1,
  CAST(coalesce(max(f4) FILTER (WHERE dtc = '94' AND "window" = 1), 0) AS BIGINT) AS f_4_94_w1,
  CAST(coalesce(max(f5) FILTER (WHERE dtc = '94' AND "window" = 1), 0.0) AS DOUBLE) AS f_5_94_w1,
  CAST(coalesce(max(f6) FILTER (WHERE dtc = '94' AND "window" = 1), 0.0) AS DOUBLE) AS f_6_94_w1,
  CAST(coalesce(max(f7) FILTER (WHERE dtc = '94' AND "window" = 1), 0) AS INTEGER) AS f_7_94_w1,
  CAST(coalesce(max(f8) FILTER (WHERE dtc = '94' AND "window" = 1), 0) AS INTEGER) AS f_8_94_w1,
  CAST(coalesce(max(f1) FILTER (WHERE dtc = '94' AND "window" = 2), 0) AS INTEGER) AS f_1_94_w2,
  CAST(coalesce(max(f2) FILTER (WHERE dtc = '94' AND "window" = 2), 0) AS INTEGER) AS f_2_94_w2,
  CAST(coalesce(max(f3) FILTER (WHERE dtc = '94' AND "window" = 2), 0) AS BIGINT) AS f_3_94_w2,
  CAST(coalesce(max(f4) FILTER (WHERE dtc = '94' AND "window" = 2), 0) AS BIGINT) AS f_4_94_w2,
  CAST(coalesce(max(f5) FILTER (WHERE dtc = '94' AND "window" = 2), 0.0) AS DOUBLE) AS f_5_94_w2,
  CAST(coalesce(max(f6) FILTER (WHERE dtc = '94' AND "window" = 2), 0.0) AS DOUBLE) AS f_6_94_w2,
  CAST(coalesce(max(f7) FILTER (WHERE dtc = '94' AND "window" = 2), 0) AS INTEGER) AS f_7_94_w2,
  CAST(coalesce(max(f8) FILTER (WHERE dtc = '94' AND "window" = 2), 0) AS INTEGER) AS f_8_94_w2,
  CAST(coalesce(max(f1) FILTER (WHERE dtc = '0401' AND "window" = 1), 0) AS INTEGER) AS f_1_0401_w1,
  CAST(coalesce(max(f2) FILTER (WHERE dtc = '0401' AND "window" = 1), 0) AS INTEGER) AS f_2_0401_w1,
  CAST(coalesce(max(f3) FILTER (WHERE dtc = '0401' AND "window" = 1), 0) AS BIGINT) AS f_3_0401_w1,
  CAST(coalesce(max(f4) FILTER (WHERE dtc = '0401' AND "window" = 1), 0) AS BIGINT) AS f_4_0401_w1,
  CAST(coalesce(max(f5) FILTER (WHERE dtc = '0401' AND "window" = 1), 0.0) AS DOUBLE) AS f_5_0401_w1,
  CAST(coalesce(max(f6) FILTER (WHERE dtc = '0401' AND "window" = 1), 0.0) AS DOUBLE) AS f_6_0401_w1,
  CAST(coalesce(max(f7) FILTER (WHERE dtc = '0401' AND "window" = 1), 0) AS INTEGER) AS f_7_0401_w1,
  CAST(coalesce(max(f8) FILTER (WHERE dtc = '0401' AND "window" = 1), 0) AS INTEGER) AS f_8_0401_w1,
  CAST(coalesce(max(f1) FILTER (WHERE dtc = '0401' AND "window" = 2), 0) AS INTEGER) AS f_1_0401_w2,
  CAST(coalesce(max(f2) FILTER (WHERE dtc = '0401' AND "window" = 2), 0) AS INTEGER) AS f_2_0401_w2,
  CAST(coalesce(max(f3) FILTER (WHERE dtc = '0401' AND "window" = 2), 0) AS BIGINT) AS f_3_0401_w2,
  CAST(coalesce(max(f4) FILTER (WHERE dtc = '0401' AND "window" = 2), 0) AS BIGINT) AS f_4_0401_w2,
  CAST(coalesce(max(f5) FILTER (WHERE dtc = '0401' AND "window" = 2), 0.0) AS DOUBLE) AS f_5_0401_w2,
  CAST(coalesce(max(f6) FILTER (WHERE dtc = '0401' AND "window" = 2), 0.0) AS DOUBLE) AS f_6_0401_w2,
  CAST(coalesce(max(f7) FILTER (WHERE dtc = '0401' AND "window" = 2), 0) AS INTEGER) AS f_7_0401_w2,
  CAST(coalesce(max(f8) FILTER (WHERE dtc = '0401' AND "window" = 2), 0) AS INTEGER) AS f_8_0401_w2,
  CAST(coalesce(max(f1) FILTER (WHERE dtc = '2457' AND "window" = 1), 0) AS INTEGER) AS f_1_2457_w1,
  CAST(coalesce(max(f2) FILTER (WHERE dtc = '2457' AND "window" = 1), 0) AS INTEGER) AS f_2_2457_w1,
  CAST(coalesce(max(f3) FILTER (WHERE dtc = '2457' AND "window" = 1), 0) AS BIGINT) AS f_3_2457_w1,
  CAST(coalesce(max(f4) FILTER (WHERE dtc = '2457' AND "window" = 1), 0) AS BIGINT) AS f_4_2457_w1,
  CAST(coalesce(max(f5) FILTER (WHERE dtc = '2457' AND "window" = 1), 0.0) AS DOUBLE) AS f_5_2457_w1,
  CAST(coalesce(max(f6) FILTER (WHERE dtc = '2457' AND "window" = 1), 0.0) AS DOUBLE) AS f_6_2457_w1,
  CAST(coalesce(max(f7) FILTER (WHERE dtc = '2457' AND "window" = 1), 0) AS INTEGER) AS f_7_2457_w1,
  CAST(coalesce(max(f8) FILTER (WHERE dtc = '2457' AND "window" = 1), 0) AS INTEGER) AS f_8_2457_w1,
  CAST(coalesce(max(f1) FILTER (WHERE dtc = '2457' AND "window" = 2), 0) AS INTEGER) AS f_1_2457_w2,
  CAST(coalesce(max(f2) FILTER (WHERE dtc = '2457' AND "window" = 2), 0) AS INTEGER) AS f_2_2457_w2,
  CAST(coalesce(max(f3) FILTER (WHERE dtc = '2457' AND "window" = 2), 0) AS BIGINT) AS f_3_2457_w2,
  CAST(coalesce(max(f4) FILTER (WHERE dtc = '2457' AND "window" = 2), 0) AS BIGINT) AS f_4_2457_w2,
  CAST(coalesce(max(f5) FILTER (WHERE dtc = '2457' AND "window" = 2), 0.0) AS DOUBLE) AS f_5_2457_w2,
  CAST(coalesce(max(f6) FILTER (WHERE dtc = '2457' AND "window" = 2), 0.0) AS DOUBLE) AS f_6_2457_w2,
  CAST(coalesce(max(f7) FILTER (WHERE dtc = '2457' AND "window" = 2), 0) AS INTEGER) AS f_7_2457_w2,
  CAST(coalesce(max(f8) FILTER (WHERE dtc = '2457' AND "window" = 2), 0) AS INTEGER) AS f_8_2457_w2
FROM grid g LEFT JOIN wf ON wf.vin = g.vin AND wf.calendar_day = g.calendar_day
GROUP BY g.vin, g.calendar_day
