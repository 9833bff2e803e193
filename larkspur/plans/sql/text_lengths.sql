SELECT person_id, source_file, line_no, length(bio)::INTEGER AS bio_chars, length(trim(regexp_replace(bio, '[ \t\n\r\x0B\f]+', ' ', 'g'), ' '))::INTEGER AS bio_clean_chars FROM person_rows
