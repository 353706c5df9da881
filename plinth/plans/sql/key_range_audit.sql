-- Gaps and empty cells among the sequential keys.
WITH parsed AS (
  SELECT row_key, c,
         CASE WHEN regexp_full_match(substr(row_key, 2), '[0-9]{8,}')
              THEN TRY_CAST(substr(row_key, 2) AS BIGINT) - 1 END AS i
  FROM seq_cells
), keyed AS (
  SELECT p.*, chr(CAST(65 + i // 250000 + CASE WHEN 65 + i // 250000 >= 90 THEN 7 ELSE 0 END AS INTEGER))
              || printf('%08d', i + 1) AS k
  FROM parsed p WHERE i >= 0
), valid AS (SELECT i, row_key, c FROM keyed WHERE k = row_key)
, wanted AS (
  SELECT range AS i FROM range((SELECT coalesce(max(i) + 1, 0) FROM valid))
)
SELECT w.i, chr(CAST(65 + w.i // 250000 + CASE WHEN 65 + w.i // 250000 >= 90 THEN 7 ELSE 0 END AS INTEGER))
            || printf('%08d', w.i + 1) AS row_key,
       CASE WHEN v.i IS NULL THEN 'absent' ELSE 'null' END AS reason
FROM wanted w LEFT JOIN valid v ON w.i = v.i
WHERE v.i IS NULL OR v.c IS NULL
