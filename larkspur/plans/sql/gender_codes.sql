WITH agreed AS (SELECT DISTINCT lower(trim(spelling, ' ')) AS spelling, gender_code FROM gender_spellings)
SELECT drop_month, gender, gender_code, count(*) AS row_count
FROM person_rows LEFT JOIN agreed ON lower(trim(gender, ' ')) = agreed.spelling
GROUP BY ALL
