SELECT person_id, name, gender, birthdate, state, zipcode, bio, start_date, source_file, line_no, drop_month, received_at FROM person_rows
ORDER BY md5('42:' || source_file || ':' || line_no::VARCHAR), source_file, line_no LIMIT 50
