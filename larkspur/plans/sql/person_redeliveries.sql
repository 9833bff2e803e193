WITH codes AS (SELECT DISTINCT state_abbr, state_name FROM state_codes),
records AS (
  SELECT DISTINCT p.person_id, p.source_file, p.line_no, p.name, p.birthdate, c.state_name AS state
  FROM person_rows p LEFT JOIN codes c ON p.state = c.state_abbr
), per_person AS (
  SELECT person_id, count(*) AS deliveries,
    count(DISTINCT {'v': name})::INTEGER AS name_values,
    count(DISTINCT {'v': birthdate})::INTEGER AS birthdate_values,
    count(DISTINCT {'v': state})::INTEGER AS state_values
  FROM records GROUP BY person_id
)
SELECT person_id, deliveries, name_values, birthdate_values, state_values,
  (name_values > 1 OR birthdate_values > 1 OR state_values > 1) AS changed
FROM per_person WHERE deliveries >= 2
