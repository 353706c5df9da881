-- Trending lines whose field count is not 12.
WITH split_lines AS (
  SELECT path, "offset", line, regexp_replace(line, ',+$', '') AS s FROM trend_lines
)
SELECT path, "offset", line, CAST(CASE WHEN s = '' AND line <> '' THEN 0 ELSE len(string_split(s, ',')) END AS INTEGER) AS fields
FROM split_lines WHERE (CASE WHEN s = '' AND line <> '' THEN 0 ELSE len(string_split(s, ',')) END) <> 12
