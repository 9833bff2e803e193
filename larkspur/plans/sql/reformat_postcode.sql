SELECT person_id, source_file, line_no, zipcode, substring(zipcode, 1, 2) || '-' || substring(zipcode, 3) AS zipcode_pl FROM person_rows
