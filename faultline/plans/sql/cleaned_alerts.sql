-- Cleaned, typed alerts of the fault feeds (shared prefix of the alert queries).
WITH alerts AS (
  SELECT * FROM (
    SELECT vin, dtc, CAST(row_id AS BIGINT) AS row_id, message_id,
           CASE WHEN dtc = '38' THEN try_strptime(fault_date_time, '%m/%d/%Y %H:%M')
                ELSE coalesce(try_strptime(fault_date_time, '%Y-%m-%d %H:%M:%S'),
                              try_strptime(fault_date_time, '%Y-%m-%d %H:%M:%S.%f')) END AS ts,
           fault_status AS status,
           try_cast(replace(road_speed_mph, ',', '.') AS DOUBLE) AS road_speed
    FROM fault_events
    WHERE row_id IS NOT NULL
      AND message_id IS NOT NULL AND message_id NOT IN ('', 'NA')
      AND fault_date_time IS NOT NULL AND fault_date_time NOT IN ('', 'NA')
      AND fault_status IS NOT NULL AND fault_status NOT IN ('', 'NA')
      AND vin IS NOT NULL AND vin NOT IN ('', 'NA')
      AND length(vin) >= 17
  ) WHERE ts IS NOT NULL
),
paired AS (
  SELECT *, lead(ts) OVER (PARTITION BY vin, dtc ORDER BY ts, row_id) AS next_ts,
            lead(status) OVER (PARTITION BY vin, dtc ORDER BY ts, row_id) AS next_status
  FROM alerts
),
svc AS (
  SELECT vin, ins_date,
         CASE WHEN ins_date IS NULL THEN 2557
              ELSE least(greatest(date_diff('day', ins_date, DATE '2021-12-31'), 0), 2557) END AS m
  FROM (SELECT vin, min(CAST(coalesce(try_strptime(ins_date, '%Y-%m-%d'), try_strptime(ins_date, '%m/%d/%Y')) AS DATE)) AS ins_date
        FROM vehicle_population GROUP BY vin)
),
grid AS (
  SELECT vin, CAST(unnest(range(0, m)) AS INTEGER) AS calendar_day FROM svc WHERE m > 0
)
