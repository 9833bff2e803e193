WITH base AS (
  SELECT *, trim(start_date, ' ') AS _t FROM person_rows
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(_t, '%m/%d/%Y')::DATE END AS _d1,
    CASE WHEN regexp_full_match(_t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(_t, '%Y-%m-%d')::DATE END AS _d2,
    CASE WHEN regexp_full_match(_t, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(_t, '%B %d, %Y')::DATE END AS _d3
  FROM base
), dated AS (
  SELECT *,
    CASE WHEN year(coalesce(_d1, _d2, _d3)) BETWEEN 1 AND 9999 THEN coalesce(_d1, _d2, _d3) END AS _date,
    CASE WHEN year(_d1) BETWEEN 1 AND 9999 THEN 'M/d/yyyy'
         WHEN year(_d2) BETWEEN 1 AND 9999 THEN 'yyyy-M-d'
         WHEN year(_d3) BETWEEN 1 AND 9999 THEN 'MMMM d, yyyy' END AS _form
  FROM parsed
), codes AS (SELECT DISTINCT state_abbr, state_name FROM state_codes), enriched AS (
  SELECT d.person_id, d.name, d.gender, d.birthdate, c.state_name AS state, d.zipcode,
    trim(regexp_replace(bio, '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS bio,
    coalesce(strftime(d._date, '%Y-%m-%d'), d.start_date) AS start_date,
    CASE WHEN d._date IS NOT NULL THEN 'Valid' ELSE 'Invalid' END AS start_date_description,
    d._date AS sd, d.source_file, d.line_no, d.drop_month, d.received_at
  FROM dated d LEFT JOIN codes c ON d.state = c.state_abbr
)
SELECT person_id, name, gender, birthdate, state, zipcode, bio, start_date, start_date_description, sd, source_file, line_no, drop_month, received_at FROM enriched
