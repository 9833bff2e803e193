SELECT 1::INTEGER AS position, 'person_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, 12::INTEGER AS column_count, count(*) FILTER (WHERE person_id IS NULL) AS null_count FROM person_rows
UNION ALL
SELECT 2::INTEGER AS position, 'name' AS column_name, 'string' AS data_type, count(*) AS row_count, 12::INTEGER AS column_count, count(*) FILTER (WHERE name IS NULL) AS null_count FROM person_rows
UNION ALL
SELECT 3::INTEGER AS position, 'gender' AS column_name, 'string' AS data_type, count(*) AS row_count, 12::INTEGER AS column_count, count(*) FILTER (WHERE gender IS NULL) AS null_count FROM person_rows
UNION ALL
SELECT 4::INTEGER AS position, 'birthdate' AS column_name, 'string' AS data_type, count(*) AS row_count, 12::INTEGER AS column_count, count(*) FILTER (WHERE birthdate IS NULL) AS null_count FROM person_rows
UNION ALL
SELECT 5::INTEGER AS position, 'state' AS column_name, 'string' AS data_type, count(*) AS row_count, 12::INTEGER AS column_count, count(*) FILTER (WHERE state IS NULL) AS null_count FROM person_rows
UNION ALL
SELECT 6::INTEGER AS position, 'zipcode' AS column_name, 'string' AS data_type, count(*) AS row_count, 12::INTEGER AS column_count, count(*) FILTER (WHERE zipcode IS NULL) AS null_count FROM person_rows
UNION ALL
SELECT 7::INTEGER AS position, 'bio' AS column_name, 'string' AS data_type, count(*) AS row_count, 12::INTEGER AS column_count, count(*) FILTER (WHERE bio IS NULL) AS null_count FROM person_rows
UNION ALL
SELECT 8::INTEGER AS position, 'start_date' AS column_name, 'string' AS data_type, count(*) AS row_count, 12::INTEGER AS column_count, count(*) FILTER (WHERE start_date IS NULL) AS null_count FROM person_rows
UNION ALL
SELECT 9::INTEGER AS position, 'source_file' AS column_name, 'string' AS data_type, count(*) AS row_count, 12::INTEGER AS column_count, count(*) FILTER (WHERE source_file IS NULL) AS null_count FROM person_rows
UNION ALL
SELECT 10::INTEGER AS position, 'line_no' AS column_name, 'bigint' AS data_type, count(*) AS row_count, 12::INTEGER AS column_count, count(*) FILTER (WHERE line_no IS NULL) AS null_count FROM person_rows
UNION ALL
SELECT 11::INTEGER AS position, 'drop_month' AS column_name, 'string' AS data_type, count(*) AS row_count, 12::INTEGER AS column_count, count(*) FILTER (WHERE drop_month IS NULL) AS null_count FROM person_rows
UNION ALL
SELECT 12::INTEGER AS position, 'received_at' AS column_name, 'timestamp' AS data_type, count(*) AS row_count, 12::INTEGER AS column_count, count(*) FILTER (WHERE received_at IS NULL) AS null_count FROM person_rows
