-- Files whose bytes equal another file's.
WITH g AS (
  SELECT content, CAST(count(*) AS BIGINT) AS copies, min(path) AS original FROM blob_files GROUP BY content
)
SELECT b.path, CAST(octet_length(b.content) AS BIGINT) AS length, g.copies, g.original
FROM blob_files b JOIN g ON b.content = g.content WHERE g.copies >= 2
