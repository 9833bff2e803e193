SELECT person_id, source_file, line_no, regexp_replace(bio, '[ \t\n\r\x0B\f]+', ' ', 'g') AS bio FROM person_rows
