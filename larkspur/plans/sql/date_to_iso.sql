SELECT person_id, source_file, line_no, strftime(timezone('UTC', received_at), '%Y-%m-%d') AS received_date FROM person_rows
