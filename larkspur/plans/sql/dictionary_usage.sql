WITH codes AS (SELECT DISTINCT state_abbr, state_name FROM state_codes), used AS (
  SELECT state, count(*) AS row_count, count(DISTINCT person_id) AS persons FROM person_rows GROUP BY state
)
SELECT c.state_abbr, c.state_name, coalesce(u.row_count, 0) AS row_count, coalesce(u.persons, 0) AS persons
FROM codes c LEFT JOIN used u ON u.state = c.state_abbr
