SELECT DISTINCT state_abbr, state_name FROM state_codes
