-- Rejected numeric text lines and why.
WITH split_lines AS (
  SELECT path, "offset", line, regexp_replace(line, ' +$', '') AS s FROM vector_lines
), fields AS (
  SELECT path, "offset", line, string_split(s, ' ') AS a,
         CASE WHEN line = '' THEN 1 WHEN s = '' THEN 0 ELSE len(string_split(s, ' ')) END AS n
  FROM split_lines
), tagged AS (
  SELECT *, CASE WHEN n <> 3 THEN 'fields'
                 WHEN NOT list_bool_and(list_transform(a, lambda x: regexp_full_match(x,
                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)')))
                 THEN 'number' END AS reason
  FROM fields
)
SELECT path, "offset", line, reason FROM tagged WHERE reason IS NOT NULL
