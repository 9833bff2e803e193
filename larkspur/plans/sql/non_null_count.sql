SELECT 'person_id' AS column_name, count(person_id) AS non_null FROM person_rows
UNION ALL
SELECT 'name' AS column_name, count(name) AS non_null FROM person_rows
UNION ALL
SELECT 'gender' AS column_name, count(gender) AS non_null FROM person_rows
UNION ALL
SELECT 'birthdate' AS column_name, count(birthdate) AS non_null FROM person_rows
UNION ALL
SELECT 'state' AS column_name, count(state) AS non_null FROM person_rows
UNION ALL
SELECT 'zipcode' AS column_name, count(zipcode) AS non_null FROM person_rows
UNION ALL
SELECT 'bio' AS column_name, count(bio) AS non_null FROM person_rows
UNION ALL
SELECT 'start_date' AS column_name, count(start_date) AS non_null FROM person_rows
UNION ALL
SELECT 'source_file' AS column_name, count(source_file) AS non_null FROM person_rows
UNION ALL
SELECT 'line_no' AS column_name, count(line_no) AS non_null FROM person_rows
UNION ALL
SELECT 'drop_month' AS column_name, count(drop_month) AS non_null FROM person_rows
UNION ALL
SELECT 'received_at' AS column_name, count(received_at) AS non_null FROM person_rows
