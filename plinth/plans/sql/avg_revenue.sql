-- Mean revenue per month and device.
WITH split_lines AS (
  SELECT path, "offset", line, regexp_replace(line, ',+$', '') AS s FROM revenue_lines
), fields AS (
  SELECT path, "offset", line, string_split(s, ',') AS a,
         CASE WHEN s = '' THEN 0 ELSE len(string_split(s, ',')) END AS n
  FROM split_lines
), tagged AS (
  SELECT *, CASE WHEN n < 9 THEN 'fields'
                 WHEN NOT coalesce(regexp_full_match(a[5], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *| *[+-]?(NaN|Infinity) *'), FALSE) THEN 'revenue' END AS reason,
         trim(a[5], ' ') AS v
  FROM fields
), rec AS (
  SELECT path, "offset", a[2] AS month, a[4] AS device,
         CASE WHEN regexp_replace(v, '^[+-]', '') = 'NaN' THEN CAST('NaN' AS DOUBLE)
              WHEN v IN ('Infinity', '+Infinity') THEN CAST('Infinity' AS DOUBLE)
              WHEN v = '-Infinity' THEN CAST('-Infinity' AS DOUBLE)
              ELSE TRY_CAST(v AS DOUBLE) END AS revenue
  FROM tagged WHERE reason IS NULL
)
SELECT month, device, avg(revenue) AS avg_revenue FROM rec GROUP BY month, device
