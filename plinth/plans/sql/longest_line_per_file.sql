-- Per file, its longest line.
WITH t AS (
  SELECT path, "offset", CAST(length(line) AS BIGINT) AS chars, "offset" + strlen(line) + 1 AS e FROM text_lines
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY chars DESC, "offset") AS rn,
         count(*) OVER (PARTITION BY path) AS lines,
         max("offset") OVER (PARTITION BY path) AS last_offset
  FROM t
)
SELECT r.path, CAST(r.lines AS BIGINT) AS lines,
       CAST((SELECT e FROM t WHERE t.path = r.path AND t."offset" = r.last_offset LIMIT 1) AS BIGINT) AS bytes,
       r."offset" AS longest_offset, r.chars AS longest_chars
FROM ranked r WHERE rn = 1
