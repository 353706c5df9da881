-- Requested keys read back from the stored table.
SELECT r.request_no, r.row_key, s.datas, s.types, s.units,
       (s.row_key IS NOT NULL AND s.datas IS NOT NULL) AS found
FROM key_requests r LEFT JOIN sensor_store s ON r.row_key = s.row_key
