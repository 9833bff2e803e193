SELECT person_id, source_file, line_no, trim(regexp_replace(bio, '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS bio FROM person_rows
