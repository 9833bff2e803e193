SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE bio LIKE '%' || chr(10) || '%' OR bio LIKE '%' || chr(9) || '%' OR bio LIKE '%  %') AS matching_rows
FROM person_rows
