WITH news AS (
  SELECT date_trunc('month', received_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH AS run_at, drop_month, count(*) AS n
  FROM person_rows GROUP BY ALL
)
SELECT run_at AT TIME ZONE 'UTC' AS run_at, drop_month AS load_month, n AS new_rows,
  (sum(n) OVER (PARTITION BY drop_month ORDER BY run_at))::BIGINT AS row_count
FROM news
