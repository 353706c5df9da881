-- The first hundred thousand sequential keys read back.
WITH wanted AS (
  SELECT range AS i, chr(CAST(65 + range // 250000 + CASE WHEN 65 + range // 250000 >= 90 THEN 7 ELSE 0 END AS INTEGER))
                     || printf('%08d', range + 1) AS row_key
  FROM range(100000)
)
SELECT w.i, w.row_key, s.c, (s.row_key IS NOT NULL AND s.c IS NOT NULL) AS found
FROM wanted w LEFT JOIN seq_cells s ON w.row_key = s.row_key
