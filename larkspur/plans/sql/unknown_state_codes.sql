SELECT state, count(*) AS row_count, count(DISTINCT person_id) AS persons
FROM person_rows
WHERE state IS NOT NULL AND state NOT IN (SELECT state_abbr FROM state_codes)
GROUP BY state
