WITH counts AS (
  SELECT gender AS value, count(*) AS value_count FROM person_rows WHERE gender IS NOT NULL GROUP BY gender
)
SELECT value, value_count, row_number() OVER (ORDER BY value_count DESC, encode(value) ASC) AS rank FROM counts
