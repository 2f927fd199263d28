SELECT g.vin, g.calendar_day FROM grid g LEFT JOIN progress_ledger l ON l.vin = g.vin
WHERE l.vin IS NULL OR l.calculation = 'NF'
   OR (l.calculation = 'UP' AND (l.total_rows IS NULL OR g.calendar_day > l.total_rows))
