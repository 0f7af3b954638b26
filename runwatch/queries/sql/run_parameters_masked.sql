-- uses: parameter_entries
SELECT * EXCLUDE (first_place) FROM parameter_entries
