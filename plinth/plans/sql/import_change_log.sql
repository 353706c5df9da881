-- Insert, update or no change per batch key.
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
SELECT w.row_key,
       CASE WHEN s.row_key IS NULL THEN 'inserted'
            WHEN w.datas IS NOT DISTINCT FROM s.datas AND w.types IS NOT DISTINCT FROM s.types
                 AND w.units IS NOT DISTINCT FROM s.units THEN 'unchanged'
            ELSE 'updated' END AS change,
       s.datas AS old_datas, w.datas AS new_datas
FROM winners w LEFT JOIN sensor_store s ON w.row_key = s.row_key
