WITH shaped AS (
  SELECT drop_month,
    CASE
      WHEN zipcode IS NULL THEN 'missing'
      WHEN regexp_full_match(zipcode, '[0-9]{5}') THEN 'five_digits'
      WHEN regexp_full_match(zipcode, '[0-9]{5}-[0-9]{4}') THEN 'zip4_hyphen'
      WHEN regexp_full_match(zipcode, '[0-9]{9}') THEN 'zip4_plain'
      WHEN regexp_full_match(zipcode, '[0-9]{1,4}') THEN 'short_digits'
      WHEN trim(zipcode, ' ') = '' THEN 'empty'
      WHEN regexp_full_match(trim(zipcode, ' '), '[0-9]{5}|[0-9]{5}-[0-9]{4}|[0-9]{9}|[0-9]{1,4}') THEN 'padded'
      ELSE 'other'
    END AS shape
  FROM person_rows
)
SELECT drop_month, shape, count(*) AS row_count FROM shaped GROUP BY ALL
