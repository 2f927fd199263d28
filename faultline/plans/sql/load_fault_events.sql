SELECT vin, dtc, row_id, message_id, ts, status, road_speed FROM alerts
