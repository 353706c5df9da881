-- Stored rows in a key range.
SELECT row_key, datas, types, units FROM sensor_store
WHERE row_key >= '0001000' AND row_key < '0002000'
