-- Per trending file: lines, headers, rejected lines, repeated records and loaded records.
WITH fields AS (
  SELECT path, "offset", line, string_split(regexp_replace(line, ',+$', ''), ',') AS a FROM trend_lines
), tagged AS (
  SELECT *, CASE WHEN len(a) <> 12 THEN 'rejected' WHEN a[1] = 'video_id' THEN 'header' ELSE 'record' END AS kind
  FROM fields
), turns AS (
  SELECT path, kind, row_number() OVER (PARTITION BY kind, line ORDER BY path, "offset") AS turn FROM tagged
)
SELECT path, count(*) AS lines, count(*) FILTER (kind = 'header') AS headers,
       count(*) FILTER (kind = 'rejected') AS rejected,
       count(*) FILTER (kind = 'record' AND turn > 1) AS repeats,
       count(*) FILTER (kind = 'record' AND turn = 1) AS loaded
FROM turns GROUP BY path
