SELECT vin, dtc, CAST(ts AS DATE) AS day, status, count(*) AS alerts,
       count(*) FILTER (WHERE road_speed = 0) AS zero_speed, min(ts) AS first_ts, max(ts) AS last_ts
FROM alerts GROUP BY vin, dtc, CAST(ts AS DATE), status
