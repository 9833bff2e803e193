SELECT source_file, min(drop_month) AS drop_month, min(received_at) AS received_at,
  count(*) AS row_count, count(DISTINCT line_no) AS records, count(*) - count(DISTINCT line_no) AS repeated_rows,
  max(line_no) AS max_line_no, max(line_no) - count(DISTINCT line_no) AS missing_lines
FROM person_rows GROUP BY source_file
