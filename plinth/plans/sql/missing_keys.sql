-- Requested keys with no stored reading.
SELECT r.request_no, r.row_key
FROM key_requests r LEFT JOIN sensor_store s ON r.row_key = s.row_key
WHERE s.row_key IS NULL OR s.datas IS NULL
