WITH codes AS (SELECT DISTINCT state_abbr, state_name FROM state_codes)
SELECT c.state_name AS state, count(*) AS row_count, count(*)::DOUBLE / (SELECT count(*) FROM person_rows) AS share
FROM person_rows p LEFT JOIN codes c ON p.state = c.state_abbr
GROUP BY c.state_name
