-- Runs of successive trending days per video and country, with the pause before each.
WITH f AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS a FROM trend_lines
), days AS (
  SELECT DISTINCT a[1] AS video_id, a[12] AS country, CAST(try_strptime('20' || a[2], '%Y.%d.%m') AS DATE) AS day
  FROM f WHERE len(a) = 12 AND a[1] <> 'video_id' AND regexp_full_match(a[2], '[0-9]{2}\.[0-9]{1,2}\.[0-9]{1,2}')
), starts AS (
  SELECT *, CASE WHEN day - lag(day) OVER w = 1 THEN 0 ELSE 1 END AS fresh
  FROM days WHERE day IS NOT NULL WINDOW w AS (PARTITION BY video_id, country ORDER BY day)
), numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY video_id, country ORDER BY day) AS run FROM starts
), runs AS (
  SELECT video_id, country, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days
  FROM numbered GROUP BY video_id, country, run
)
SELECT *, CAST(first_day - lag(last_day) OVER (PARTITION BY video_id, country ORDER BY first_day) - 1 AS INTEGER) AS pause
FROM runs
