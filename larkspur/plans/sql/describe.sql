SELECT 'person_id' AS column_name, count(person_id) AS count, avg(person_id::HUGEINT)::DOUBLE AS mean, stddev_samp(person_id::DOUBLE) AS stddev, min(person_id)::VARCHAR AS min, max(person_id)::VARCHAR AS max FROM person_rows
UNION ALL
SELECT 'name' AS column_name, count(name) AS count, avg(CASE WHEN regexp_full_match(name, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN regexp_extract(name, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1)::DOUBLE END) AS mean, stddev_samp(CASE WHEN regexp_full_match(name, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN regexp_extract(name, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1)::DOUBLE END) AS stddev, min(name) AS min, max(name) AS max FROM person_rows
UNION ALL
SELECT 'gender' AS column_name, count(gender) AS count, avg(CASE WHEN regexp_full_match(gender, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN regexp_extract(gender, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1)::DOUBLE END) AS mean, stddev_samp(CASE WHEN regexp_full_match(gender, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN regexp_extract(gender, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1)::DOUBLE END) AS stddev, min(gender) AS min, max(gender) AS max FROM person_rows
UNION ALL
SELECT 'birthdate' AS column_name, count(birthdate) AS count, avg(CASE WHEN regexp_full_match(birthdate, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN regexp_extract(birthdate, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1)::DOUBLE END) AS mean, stddev_samp(CASE WHEN regexp_full_match(birthdate, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN regexp_extract(birthdate, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1)::DOUBLE END) AS stddev, min(birthdate) AS min, max(birthdate) AS max FROM person_rows
UNION ALL
SELECT 'state' AS column_name, count(state) AS count, avg(CASE WHEN regexp_full_match(state, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN regexp_extract(state, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1)::DOUBLE END) AS mean, stddev_samp(CASE WHEN regexp_full_match(state, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN regexp_extract(state, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1)::DOUBLE END) AS stddev, min(state) AS min, max(state) AS max FROM person_rows
UNION ALL
SELECT 'zipcode' AS column_name, count(zipcode) AS count, avg(CASE WHEN regexp_full_match(zipcode, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN regexp_extract(zipcode, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1)::DOUBLE END) AS mean, stddev_samp(CASE WHEN regexp_full_match(zipcode, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN regexp_extract(zipcode, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1)::DOUBLE END) AS stddev, min(zipcode) AS min, max(zipcode) AS max FROM person_rows
UNION ALL
SELECT 'bio' AS column_name, count(bio) AS count, avg(CASE WHEN regexp_full_match(bio, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN regexp_extract(bio, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1)::DOUBLE END) AS mean, stddev_samp(CASE WHEN regexp_full_match(bio, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN regexp_extract(bio, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1)::DOUBLE END) AS stddev, min(bio) AS min, max(bio) AS max FROM person_rows
UNION ALL
SELECT 'start_date' AS column_name, count(start_date) AS count, avg(CASE WHEN regexp_full_match(start_date, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN regexp_extract(start_date, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1)::DOUBLE END) AS mean, stddev_samp(CASE WHEN regexp_full_match(start_date, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN regexp_extract(start_date, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1)::DOUBLE END) AS stddev, min(start_date) AS min, max(start_date) AS max FROM person_rows
UNION ALL
SELECT 'source_file' AS column_name, count(source_file) AS count, avg(CASE WHEN regexp_full_match(source_file, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN regexp_extract(source_file, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1)::DOUBLE END) AS mean, stddev_samp(CASE WHEN regexp_full_match(source_file, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN regexp_extract(source_file, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1)::DOUBLE END) AS stddev, min(source_file) AS min, max(source_file) AS max FROM person_rows
UNION ALL
SELECT 'line_no' AS column_name, count(line_no) AS count, avg(line_no::HUGEINT)::DOUBLE AS mean, stddev_samp(line_no::DOUBLE) AS stddev, min(line_no)::VARCHAR AS min, max(line_no)::VARCHAR AS max FROM person_rows
UNION ALL
SELECT 'drop_month' AS column_name, count(drop_month) AS count, avg(CASE WHEN regexp_full_match(drop_month, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN regexp_extract(drop_month, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1)::DOUBLE END) AS mean, stddev_samp(CASE WHEN regexp_full_match(drop_month, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*') THEN regexp_extract(drop_month, '[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*', 1)::DOUBLE END) AS stddev, min(drop_month) AS min, max(drop_month) AS max FROM person_rows
