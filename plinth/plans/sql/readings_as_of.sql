-- Last known value of each climate metric at every time a device reports.
WITH fields AS (
  SELECT path, "offset", string_split(regexp_replace(line, ',+$', ''), ',') AS a FROM sensor_lines
), readings AS (
  SELECT path, "offset", a[3] AS dev_addr, a[4] AS name, a[5] AS datas, a[7] AS data_time, TRY_CAST(a[1] AS INTEGER) AS id
  FROM fields WHERE len(a) = 7 AND regexp_full_match(a[1], '[+-]?[0-9]+')
), latest AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, name, data_time ORDER BY path DESC, "offset" DESC) = 1
), usable AS (
  SELECT dev_addr, name, data_time, id, CAST(datas AS DOUBLE) AS v FROM latest
  WHERE name IN ('温度', '湿度', '照度', '电量') AND regexp_full_match(datas, '-?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(data_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND TRY_CAST(data_time AS TIMESTAMP) IS NOT NULL
), reported AS (
  SELECT dev_addr, data_time, arg_max(v, id) FILTER (name = '温度') AS tem, arg_max(v, id) FILTER (name = '湿度') AS hum,
         arg_max(v, id) FILTER (name = '照度') AS lig, arg_max(v, id) FILTER (name = '电量') AS elc
  FROM usable GROUP BY ALL
)
SELECT dev_addr, data_time, last_value(tem IGNORE NULLS) OVER w AS tem, last_value(hum IGNORE NULLS) OVER w AS hum,
       last_value(lig IGNORE NULLS) OVER w AS lig, last_value(elc IGNORE NULLS) OVER w AS elc
FROM reported WINDOW w AS (PARTITION BY dev_addr ORDER BY data_time)
