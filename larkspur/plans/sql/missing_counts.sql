SELECT 'person_id' AS column_name, count(*) FILTER (WHERE person_id IS NULL) AS missing, (count(*) FILTER (WHERE person_id IS NULL))::DOUBLE / count(*) AS missing_share FROM person_rows
UNION ALL
SELECT 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS missing, (count(*) FILTER (WHERE name IS NULL))::DOUBLE / count(*) AS missing_share FROM person_rows
UNION ALL
SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS missing, (count(*) FILTER (WHERE gender IS NULL))::DOUBLE / count(*) AS missing_share FROM person_rows
UNION ALL
SELECT 'birthdate' AS column_name, count(*) FILTER (WHERE birthdate IS NULL) AS missing, (count(*) FILTER (WHERE birthdate IS NULL))::DOUBLE / count(*) AS missing_share FROM person_rows
UNION ALL
SELECT 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS missing, (count(*) FILTER (WHERE state IS NULL))::DOUBLE / count(*) AS missing_share FROM person_rows
UNION ALL
SELECT 'zipcode' AS column_name, count(*) FILTER (WHERE zipcode IS NULL) AS missing, (count(*) FILTER (WHERE zipcode IS NULL))::DOUBLE / count(*) AS missing_share FROM person_rows
UNION ALL
SELECT 'bio' AS column_name, count(*) FILTER (WHERE bio IS NULL) AS missing, (count(*) FILTER (WHERE bio IS NULL))::DOUBLE / count(*) AS missing_share FROM person_rows
UNION ALL
SELECT 'start_date' AS column_name, count(*) FILTER (WHERE start_date IS NULL) AS missing, (count(*) FILTER (WHERE start_date IS NULL))::DOUBLE / count(*) AS missing_share FROM person_rows
UNION ALL
SELECT 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL) AS missing, (count(*) FILTER (WHERE source_file IS NULL))::DOUBLE / count(*) AS missing_share FROM person_rows
UNION ALL
SELECT 'line_no' AS column_name, count(*) FILTER (WHERE line_no IS NULL) AS missing, (count(*) FILTER (WHERE line_no IS NULL))::DOUBLE / count(*) AS missing_share FROM person_rows
UNION ALL
SELECT 'drop_month' AS column_name, count(*) FILTER (WHERE drop_month IS NULL) AS missing, (count(*) FILTER (WHERE drop_month IS NULL))::DOUBLE / count(*) AS missing_share FROM person_rows
UNION ALL
SELECT 'received_at' AS column_name, count(*) FILTER (WHERE received_at IS NULL) AS missing, (count(*) FILTER (WHERE received_at IS NULL))::DOUBLE / count(*) AS missing_share FROM person_rows
