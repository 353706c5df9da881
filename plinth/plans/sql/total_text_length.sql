-- Total code points over all trending lines.
SELECT CAST(coalesce(sum(length(line)), 0) AS BIGINT) AS chars FROM trend_lines
