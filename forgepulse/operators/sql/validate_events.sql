-- uses: screened_records
SELECT origin AS file_name, place AS line_no, j IS NOT NULL AS is_json,
       problem IS NULL AS is_valid, problem
FROM screened_records
WHERE source = 'archive'
