SELECT person_id, name, gender, birthdate, state, zipcode, bio, start_date, source_file, line_no, drop_month, received_at FROM person_rows
WHERE ('0x' || substr(md5('42:' || source_file || ':' || line_no::VARCHAR), 1, 8))::BIGINT < 429496730
