WITH codes AS (SELECT DISTINCT state_abbr, state_name FROM state_codes)
SELECT p.person_id, p.source_file, p.line_no, p.state AS state_code, c.state_name AS state
FROM person_rows p LEFT JOIN codes c ON p.state = c.state_abbr
