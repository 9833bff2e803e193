SELECT * FROM (WITH v AS (SELECT name AS value, count(*) AS n FROM person_rows WHERE name IS NOT NULL GROUP BY name)
  SELECT 'name' AS column_name, coalesce(sum(n), 0)::BIGINT AS count, count(*) AS distinct_count,
    arg_min(value, (-n, encode(value))) AS top, max(n) AS freq FROM v)
UNION ALL
SELECT * FROM (WITH v AS (SELECT gender AS value, count(*) AS n FROM person_rows WHERE gender IS NOT NULL GROUP BY gender)
  SELECT 'gender' AS column_name, coalesce(sum(n), 0)::BIGINT AS count, count(*) AS distinct_count,
    arg_min(value, (-n, encode(value))) AS top, max(n) AS freq FROM v)
UNION ALL
SELECT * FROM (WITH v AS (SELECT birthdate AS value, count(*) AS n FROM person_rows WHERE birthdate IS NOT NULL GROUP BY birthdate)
  SELECT 'birthdate' AS column_name, coalesce(sum(n), 0)::BIGINT AS count, count(*) AS distinct_count,
    arg_min(value, (-n, encode(value))) AS top, max(n) AS freq FROM v)
UNION ALL
SELECT * FROM (WITH v AS (SELECT state AS value, count(*) AS n FROM person_rows WHERE state IS NOT NULL GROUP BY state)
  SELECT 'state' AS column_name, coalesce(sum(n), 0)::BIGINT AS count, count(*) AS distinct_count,
    arg_min(value, (-n, encode(value))) AS top, max(n) AS freq FROM v)
UNION ALL
SELECT * FROM (WITH v AS (SELECT zipcode AS value, count(*) AS n FROM person_rows WHERE zipcode IS NOT NULL GROUP BY zipcode)
  SELECT 'zipcode' AS column_name, coalesce(sum(n), 0)::BIGINT AS count, count(*) AS distinct_count,
    arg_min(value, (-n, encode(value))) AS top, max(n) AS freq FROM v)
UNION ALL
SELECT * FROM (WITH v AS (SELECT bio AS value, count(*) AS n FROM person_rows WHERE bio IS NOT NULL GROUP BY bio)
  SELECT 'bio' AS column_name, coalesce(sum(n), 0)::BIGINT AS count, count(*) AS distinct_count,
    arg_min(value, (-n, encode(value))) AS top, max(n) AS freq FROM v)
UNION ALL
SELECT * FROM (WITH v AS (SELECT start_date AS value, count(*) AS n FROM person_rows WHERE start_date IS NOT NULL GROUP BY start_date)
  SELECT 'start_date' AS column_name, coalesce(sum(n), 0)::BIGINT AS count, count(*) AS distinct_count,
    arg_min(value, (-n, encode(value))) AS top, max(n) AS freq FROM v)
UNION ALL
SELECT * FROM (WITH v AS (SELECT source_file AS value, count(*) AS n FROM person_rows WHERE source_file IS NOT NULL GROUP BY source_file)
  SELECT 'source_file' AS column_name, coalesce(sum(n), 0)::BIGINT AS count, count(*) AS distinct_count,
    arg_min(value, (-n, encode(value))) AS top, max(n) AS freq FROM v)
UNION ALL
SELECT * FROM (WITH v AS (SELECT drop_month AS value, count(*) AS n FROM person_rows WHERE drop_month IS NOT NULL GROUP BY drop_month)
  SELECT 'drop_month' AS column_name, coalesce(sum(n), 0)::BIGINT AS count, count(*) AS distinct_count,
    arg_min(value, (-n, encode(value))) AS top, max(n) AS freq FROM v)
