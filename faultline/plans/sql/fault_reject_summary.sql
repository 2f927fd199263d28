WITH r AS (
  SELECT dtc, CASE
    WHEN row_id IS NULL THEN 'row_id'
    WHEN message_id IS NULL OR message_id IN ('', 'NA') THEN 'message_id'
    WHEN fault_date_time IS NULL OR fault_date_time IN ('', 'NA') THEN 'fault_date_time'
    WHEN fault_status IS NULL OR fault_status IN ('', 'NA') THEN 'fault_status'
    WHEN vin IS NULL OR vin IN ('', 'NA') THEN 'vin'
    WHEN length(vin) <> 17 THEN 'vin_length'
    WHEN (CASE WHEN dtc = '38' THEN try_strptime(fault_date_time, '%m/%d/%Y %H:%M')
               ELSE coalesce(try_strptime(fault_date_time, '%Y-%m-%d %H:%M:%S'),
                             try_strptime(fault_date_time, '%Y-%m-%d %H:%M:%S.%f')) END) IS NULL THEN 'bad_time'
    ELSE 'ok' END AS reason
  FROM fault_events
)
SELECT dtc, reason, count(*) AS n FROM r GROUP BY dtc, reason
