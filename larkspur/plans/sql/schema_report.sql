SELECT 1::INTEGER AS position, 'person_id' AS column_name, 'bigint' AS data_type
UNION ALL
SELECT 2::INTEGER AS position, 'name' AS column_name, 'string' AS data_type
UNION ALL
SELECT 3::INTEGER AS position, 'gender' AS column_name, 'string' AS data_type
UNION ALL
SELECT 4::INTEGER AS position, 'birthdate' AS column_name, 'string' AS data_type
UNION ALL
SELECT 5::INTEGER AS position, 'state' AS column_name, 'string' AS data_type
UNION ALL
SELECT 6::INTEGER AS position, 'zipcode' AS column_name, 'string' AS data_type
UNION ALL
SELECT 7::INTEGER AS position, 'bio' AS column_name, 'string' AS data_type
UNION ALL
SELECT 8::INTEGER AS position, 'start_date' AS column_name, 'string' AS data_type
UNION ALL
SELECT 9::INTEGER AS position, 'source_file' AS column_name, 'string' AS data_type
UNION ALL
SELECT 10::INTEGER AS position, 'line_no' AS column_name, 'bigint' AS data_type
UNION ALL
SELECT 11::INTEGER AS position, 'drop_month' AS column_name, 'string' AS data_type
UNION ALL
SELECT 12::INTEGER AS position, 'received_at' AS column_name, 'timestamp' AS data_type
