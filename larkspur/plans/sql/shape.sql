SELECT count(*) AS row_count, 12::INTEGER AS column_count FROM person_rows
