SELECT s.vin, s.ins_date FROM svc s WHERE NOT EXISTS (SELECT 1 FROM progress_ledger l WHERE l.vin = s.vin)
