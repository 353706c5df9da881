-- Rejected lines per raw source and reason, with the source's total.
SELECT 'trend_lines' AS source, 'fields' AS reason, CAST(count(*) AS BIGINT) AS lines,
       (SELECT CAST(count(*) AS BIGINT) FROM trend_lines) AS total
FROM (
WITH split_lines AS (
  SELECT path, "offset", line, regexp_replace(line, ',+$', '') AS s FROM trend_lines
)
SELECT path, "offset", line, CAST(CASE WHEN s = '' THEN 0 ELSE len(string_split(s, ',')) END AS INTEGER) AS fields
FROM split_lines WHERE (CASE WHEN s = '' THEN 0 ELSE len(string_split(s, ',')) END) <> 12
) GROUP BY ALL
UNION ALL
SELECT 'revenue_lines' AS source, reason AS reason, CAST(count(*) AS BIGINT) AS lines,
       (SELECT CAST(count(*) AS BIGINT) FROM revenue_lines) AS total
FROM (
WITH split_lines AS (
  SELECT path, "offset", line, regexp_replace(line, ',+$', '') AS s FROM revenue_lines
), fields AS (
  SELECT path, "offset", line, string_split(s, ',') AS a,
         CASE WHEN s = '' THEN 0 ELSE len(string_split(s, ',')) END AS n
  FROM split_lines
), tagged AS (
  SELECT *, CASE WHEN n < 9 THEN 'fields'
                 WHEN NOT coalesce(regexp_full_match(a[5], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *| *[+-]?(NaN|Infinity) *'), FALSE) THEN 'revenue' END AS reason,
         trim(a[5], ' ') AS v
  FROM fields
), rec AS (
  SELECT path, "offset", a[2] AS month, a[4] AS device,
         CASE WHEN regexp_replace(v, '^[+-]', '') = 'NaN' THEN CAST('NaN' AS DOUBLE)
              WHEN v IN ('Infinity', '+Infinity') THEN CAST('Infinity' AS DOUBLE)
              WHEN v = '-Infinity' THEN CAST('-Infinity' AS DOUBLE)
              ELSE TRY_CAST(v AS DOUBLE) END AS revenue
  FROM tagged WHERE reason IS NULL
)
SELECT path, "offset", line, reason FROM tagged WHERE reason IS NOT NULL
) GROUP BY ALL
UNION ALL
SELECT 'sensor_lines' AS source, reason AS reason, CAST(count(*) AS BIGINT) AS lines,
       (SELECT CAST(count(*) AS BIGINT) FROM sensor_lines) AS total
FROM (
WITH split_lines AS (
  SELECT path, "offset", line, regexp_replace(line, ',+$', '') AS s FROM sensor_lines
), fields AS (
  SELECT path, "offset", line, string_split(s, ',') AS a,
         CASE WHEN s = '' THEN 0 ELSE len(string_split(s, ',')) END AS n
  FROM split_lines
), tagged AS (
  SELECT *, CASE WHEN regexp_full_match(a[1], '[+-]?[0-9]+') THEN TRY_CAST(a[1] AS INTEGER) END AS id
  FROM fields
), tagged2 AS (
  SELECT *, CASE WHEN n <> 7 THEN 'fields' WHEN id IS NULL THEN 'id' END AS reason FROM tagged
), readings AS (
  SELECT path, "offset", id, a[2] AS types, a[4] AS data_name,
         CASE a[4] WHEN '温度' THEN 'TEM' WHEN '湿度' THEN 'HUM' WHEN '照度' THEN 'LIG'
                   WHEN '电量' THEN 'ELC' ELSE a[4] END AS metric,
         a[5] AS datas, CASE WHEN a[6] = '' THEN 'NULL' ELSE a[6] END AS units, a[7] AS data_time
  FROM tagged2 WHERE reason IS NULL
), typed AS (
  SELECT path, "offset", id, printf('%07d', id) || '#' || metric || '#' || data_time AS row_key,
         types, data_name, metric, datas, units, data_time
  FROM readings
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY path DESC, "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY row_key) AS lines
  FROM typed
), winners AS (
  SELECT row_key, datas, types, units, CAST(lines AS BIGINT) AS lines FROM ranked WHERE rn = 1
), merged AS (
  SELECT row_key, datas, types, units FROM winners
  UNION ALL
  SELECT row_key, datas, types, units FROM sensor_store
  WHERE row_key NOT IN (SELECT row_key FROM winners)
)
SELECT path, "offset", line, reason FROM tagged2 WHERE reason IS NOT NULL
) GROUP BY ALL
UNION ALL
SELECT 'vector_lines' AS source, reason AS reason, CAST(count(*) AS BIGINT) AS lines,
       (SELECT CAST(count(*) AS BIGINT) FROM vector_lines) AS total
FROM (
WITH split_lines AS (
  SELECT path, "offset", line, regexp_replace(line, ' +$', '') AS s FROM vector_lines
), fields AS (
  SELECT path, "offset", line, string_split(s, ' ') AS a,
         CASE WHEN line = '' THEN 1 WHEN s = '' THEN 0 ELSE len(string_split(s, ' ')) END AS n
  FROM split_lines
), tagged AS (
  SELECT *, CASE WHEN n <> 3 THEN 'fields'
                 WHEN NOT list_bool_and(list_transform(a, lambda x: regexp_full_match(x,
                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)')))
                 THEN 'number' END AS reason
  FROM fields
)
SELECT path, "offset", line, reason FROM tagged WHERE reason IS NOT NULL
) GROUP BY ALL
