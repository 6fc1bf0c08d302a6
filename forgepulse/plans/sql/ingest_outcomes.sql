-- uses: screened_records
SELECT origin AS file_name, outcome, count(*) AS lines, min(place) AS first_line_no
FROM screened_records
WHERE source = 'archive'
GROUP BY ALL
