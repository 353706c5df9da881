-- Per two countries: shared videos, and in which of the two they trend first.
WITH fields AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS a FROM trend_lines
), rec AS (
  SELECT a[1] AS video_id, a[12] AS country,
         CASE WHEN regexp_full_match(a[2], '[0-9]{2}\.[0-9]{1,2}\.[0-9]{1,2}')
              THEN CAST(try_strptime('20' || a[2], '%Y.%d.%m') AS DATE) END AS day
  FROM fields WHERE len(a) = 12 AND a[1] <> 'video_id'
), first_day AS (
  SELECT video_id, country, min(day) AS day FROM rec WHERE day IS NOT NULL GROUP BY ALL
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared_videos,
       count(*) FILTER (a.day < b.day) AS first_in_a, count(*) FILTER (a.day > b.day) AS first_in_b
FROM first_day a JOIN first_day b ON a.video_id = b.video_id AND a.country < b.country
GROUP BY ALL
