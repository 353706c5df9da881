-- Growth statistics per category.
WITH split_lines AS (
  SELECT path, "offset", line, regexp_replace(line, ',+$', '') AS s
  FROM trend_lines
), fields AS (
  SELECT path, "offset", line, string_split(s, ',') AS a,
         CASE WHEN s = '' THEN 0 ELSE len(string_split(s, ',')) END AS n
  FROM split_lines
), rec AS (
  SELECT path, "offset", line,
         a[1] AS video_id,
         CASE WHEN regexp_full_match(a[2], '[0-9]{2}\.[0-9]{1,2}\.[0-9]{1,2}')
              THEN CAST(try_strptime('20' || a[2], '%Y.%d.%m') AS DATE) END AS trending_date,
         CASE WHEN regexp_full_match(a[3], '-?[0-9]+') THEN TRY_CAST(a[3] AS INTEGER) END AS category_id,
         a[4] AS category,
         a[5] AS publish_time,
         CASE WHEN regexp_full_match(a[6], '-?[0-9]+') THEN TRY_CAST(a[6] AS BIGINT) END AS views,
         CASE WHEN regexp_full_match(a[7], '-?[0-9]+') THEN TRY_CAST(a[7] AS BIGINT) END AS likes,
         CASE WHEN regexp_full_match(a[8], '-?[0-9]+') THEN TRY_CAST(a[8] AS BIGINT) END AS dislikes,
         CASE WHEN regexp_full_match(a[9], '-?[0-9]+') THEN TRY_CAST(a[9] AS BIGINT) END AS comment_count,
         CASE lower(a[10]) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS ratings_disabled,
         CASE lower(a[11]) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS video_error_or_removed,
         a[12] AS country
  FROM fields
  WHERE n = 12 AND a[1] <> 'video_id'
), usable AS (
  SELECT video_id, category, country, trending_date, likes, dislikes FROM rec
  WHERE trending_date IS NOT NULL AND likes IS NOT NULL AND dislikes IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY video_id, category, country
                               ORDER BY trending_date, likes, dislikes) AS rn
  FROM usable
), growth AS (
  SELECT video_id, category, country,
         CAST((max(dislikes) FILTER (WHERE rn = 2) - max(dislikes) FILTER (WHERE rn = 1))
            - (max(likes) FILTER (WHERE rn = 2) - max(likes) FILTER (WHERE rn = 1)) AS BIGINT) AS growth
  FROM numbered WHERE rn <= 2
  GROUP BY video_id, category, country
  HAVING count(*) = 2
)
SELECT category, CAST(count(*) AS BIGINT) AS groups, CAST(count(*) FILTER (WHERE growth > 0) AS BIGINT) AS positive,
       CAST(sum(growth) AS BIGINT) AS total_growth, max(growth) AS max_growth, min(growth) AS min_growth,
       CAST(sum(growth) AS DOUBLE) / count(*) AS mean_growth
FROM growth GROUP BY category
