WITH base AS (SELECT *, trim(start_date, ' ') AS _t FROM person_rows)
SELECT person_id, source_file, line_no, start_date,
  CASE WHEN regexp_full_match(_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        AND year(try_strptime(_t, '%m/%d/%Y')) BETWEEN 1 AND 9999
       THEN try_strptime(_t, '%m/%d/%Y')::DATE END AS parsed
FROM base
