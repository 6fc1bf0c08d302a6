-- uses: raw_records
SELECT origin AS file_name, place AS line_no, coalesce(json_normalize(j)::VARCHAR, '{}') AS json,
       j IS NULL AS is_default
FROM raw_records
WHERE source = 'archive'
