-- uses: raw_records
SELECT row_number() OVER (ORDER BY place) AS position, j ->> '$.id' AS event_id,
       j ->> '$.type' AS event_type, j ->> '$.repo.name' AS repo_name
FROM raw_records
WHERE source = 'archive' AND origin = '2024-04-29-15.json.gz' AND j IS NOT NULL
QUALIFY position <= 50000
