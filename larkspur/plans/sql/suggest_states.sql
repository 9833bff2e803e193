WITH entries AS (SELECT DISTINCT state_abbr, state_name FROM state_codes), unknown AS (
  SELECT state, count(*) AS row_count FROM person_rows
  WHERE state IS NOT NULL AND state NOT IN (SELECT state_abbr FROM state_codes) GROUP BY state
), near AS (
  SELECT u.state, e.*, least(levenshtein(lower(trim(u.state, ' ')), lower(trim(state_abbr, ' '))),
    levenshtein(lower(trim(u.state, ' ')), lower(trim(state_name, ' '))))::INTEGER AS distance
  FROM unknown u, entries e QUALIFY distance <= 1 AND distance = min(distance) OVER (PARTITION BY u.state)
)
SELECT state, state_abbr, state_name, distance, row_count FROM unknown LEFT JOIN near USING (state)
