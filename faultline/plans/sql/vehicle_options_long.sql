-- after vehicles_dedup
SELECT vin, option, value FROM long
