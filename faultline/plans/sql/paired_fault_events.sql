SELECT vin, dtc, row_id, ts, status, next_ts, next_status,
       date_diff('second', date_trunc('second', ts), date_trunc('second', next_ts)) AS gap_s
FROM paired
