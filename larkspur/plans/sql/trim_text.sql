SELECT person_id, source_file, line_no, trim(name, ' ') AS name, trim(gender, ' ') AS gender, trim(state, ' ') AS state, trim(zipcode, ' ') AS zipcode FROM person_rows
