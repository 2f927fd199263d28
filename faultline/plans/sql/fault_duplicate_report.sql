WITH g AS (
  SELECT dtc, row_id, message_id, vin, fault_date_time, fault_status, road_speed_mph, count(*) AS copies
  FROM fault_events
  GROUP BY dtc, row_id, message_id, vin, fault_date_time, fault_status, road_speed_mph
)
SELECT dtc, row_id, vin, fault_date_time, copies FROM g WHERE copies > 1
