SELECT person_id, source_file, line_no, regexp_replace(bio, '\\[tbnrfsu]', ' ', 'g') AS bio FROM person_rows
