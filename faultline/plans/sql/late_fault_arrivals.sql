, prev AS (
  SELECT dtc, ts, max(ts) OVER (PARTITION BY dtc ORDER BY row_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM alerts
)
SELECT dtc, count(*) AS alerts,
       count(*) FILTER (WHERE prev_max > ts) AS late,
       CAST(coalesce(max(floor(date_diff('second', ts, prev_max) / 86400.0)) FILTER (WHERE prev_max > ts), 0) AS INTEGER) AS max_delay_days
FROM prev GROUP BY dtc
