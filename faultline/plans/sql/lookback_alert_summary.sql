, inside AS (
  SELECT * FROM paired WHERE ts > TIMESTAMP '2021-12-01 00:00:00' AND ts < TIMESTAMP '2021-12-16 00:00:00'
)
SELECT vin, dtc,
  count(*) FILTER (WHERE status = 'Y') AS active_count,
  count(*) FILTER (WHERE status = 'I') AS intermittent_count,
  CAST(coalesce(sum(date_diff('second', ts, next_ts)) FILTER (WHERE status = 'Y' AND next_ts < TIMESTAMP '2021-12-16 00:00:00'), 0) AS BIGINT) AS active_dur_s,
  CAST(coalesce(sum(date_diff('second', ts, next_ts)) FILTER (WHERE status = 'I' AND next_ts < TIMESTAMP '2021-12-16 00:00:00'), 0) AS BIGINT) AS intermittent_dur_s,
  coalesce(avg(date_diff('second', ts, next_ts)) FILTER (WHERE status = 'Y' AND next_ts < TIMESTAMP '2021-12-16 00:00:00'), 0.0) AS active_mean_s,
  coalesce(avg(date_diff('second', ts, next_ts)) FILTER (WHERE status = 'I' AND next_ts < TIMESTAMP '2021-12-16 00:00:00'), 0.0) AS intermittent_mean_s,
  count(*) FILTER (WHERE status = 'Y' AND road_speed = 0) AS active_zero_speed,
  count(*) FILTER (WHERE status = 'I' AND road_speed = 0) AS intermittent_zero_speed
FROM inside GROUP BY vin, dtc
