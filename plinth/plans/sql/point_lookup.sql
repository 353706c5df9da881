-- Literal keys read back.
SELECT k.row_key, s.c, (s.row_key IS NOT NULL AND s.c IS NOT NULL) AS found
FROM (VALUES ('A00000001'), ('A00250000'), ('B00250001'), ('Y06250000'), ('a06250001'),
             ('o10000000'), ('Z00000001')) k(row_key)
LEFT JOIN seq_cells s ON k.row_key = s.row_key
