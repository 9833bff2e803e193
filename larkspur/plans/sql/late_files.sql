WITH per_file AS (
  SELECT source_file, min(drop_month) AS drop_month, min(received_at) AS received_at
  FROM person_rows GROUP BY source_file
), delays AS (
  SELECT *, date_diff('day', last_day(strptime(drop_month || '-01', '%Y-%m-%d')::DATE),
                      timezone('UTC', received_at)::DATE)::INTEGER AS days_late
  FROM per_file
)
SELECT source_file, drop_month, received_at, days_late FROM delays WHERE days_late > 0
