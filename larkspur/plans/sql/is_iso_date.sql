SELECT person_id, source_file, line_no, start_date, coalesce(regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_strptime(start_date, '%Y-%m-%d')) BETWEEN 1 AND 9999, false) AS is_iso FROM person_rows
