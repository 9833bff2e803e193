SELECT 'line_no' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT line_no::DOUBLE AS v FROM person_rows) WHERE v IS NOT NULL
UNION ALL
SELECT 'bio_chars' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT length(bio)::DOUBLE AS v FROM person_rows) WHERE v IS NOT NULL
