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
  SELECT trim(regexp_replace(bio, '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS bio, c.state_name AS state,
    coalesce(strftime(d._date, '%Y-%m-%d'), d.start_date) AS start_date,
    CASE WHEN d._date IS NOT NULL THEN 'Valid' ELSE 'Invalid' END AS flag,
    d.bio AS raw_bio, d.state AS raw_state, d.start_date AS raw_start,
    CASE WHEN d._date IS NOT NULL THEN 'Valid' ELSE 'Invalid' END AS raw_flag
  FROM dated d LEFT JOIN codes c ON d.state = c.state_abbr
), totals AS (
  SELECT
    count(*) FILTER (WHERE raw_bio LIKE '%' || chr(10) || '%' OR raw_bio LIKE '%' || chr(9) || '%' OR raw_bio LIKE '%  %') AS raw_ws,
    count(*) FILTER (WHERE length(raw_state) < 3) AS raw_len,
    1::BIGINT AS raw_type,
    count(*) FILTER (WHERE (raw_flag = 'Valid') <> coalesce(regexp_full_match(raw_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_strptime(raw_start, '%Y-%m-%d')) BETWEEN 1 AND 9999, false)) AS raw_iso,
    count(*) FILTER (WHERE bio LIKE '%' || chr(10) || '%' OR bio LIKE '%' || chr(9) || '%' OR bio LIKE '%  %') AS en_ws,
    count(*) FILTER (WHERE length(state) < 3) AS en_len,
    0::BIGINT AS en_type,
    count(*) FILTER (WHERE coalesce(flag = 'Valid', false) <> coalesce(regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_strptime(start_date, '%Y-%m-%d')) BETWEEN 1 AND 9999, false)) AS en_iso
  FROM enriched
)
SELECT 'raw' AS stage, 'check_iso_dates' AS check_name, raw_iso::BIGINT AS violations, raw_iso = 0 AS passed FROM totals
UNION ALL
SELECT 'enriched', 'check_iso_dates', en_iso::BIGINT, en_iso = 0 FROM totals
