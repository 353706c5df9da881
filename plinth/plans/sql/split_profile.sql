-- Line statistics per 16 KiB range of each text file.
WITH t AS (
  SELECT path, "offset", length(line) AS chars, "offset" + strlen(line) + 1 AS e,
         (greatest("offset" - 1, 0) // 16384) * 16384 AS start
  FROM text_lines
), sizes AS (
  SELECT path, arg_max(e, "offset") AS size FROM t GROUP BY path
), profile AS (
  SELECT t.path, CAST(start AS BIGINT) AS start, CAST(least(16384, size - start) AS BIGINT) AS length,
         CAST(count(*) AS BIGINT) AS lines, CAST(sum(chars) AS BIGINT) AS chars,
         CAST(sum(chars) // count(*) AS BIGINT) AS avg_len
  FROM t JOIN sizes USING (path) GROUP BY t.path, start, size
)
SELECT * FROM profile
