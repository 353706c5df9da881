-- The first thousand requests read back.
SELECT r.request_no, r.row_key, s.datas, s.types, s.units,
       (s.row_key IS NOT NULL AND s.datas IS NOT NULL) AS found
FROM (SELECT * FROM key_requests ORDER BY request_no LIMIT 1000) r
LEFT JOIN sensor_store s ON r.row_key = s.row_key
