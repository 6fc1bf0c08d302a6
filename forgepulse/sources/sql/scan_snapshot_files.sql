-- uses: raw_records
SELECT origin AS file_name, origin_time AS saved_at, place AS position, j ->> '$.id' AS event_id,
       j ->> '$.type' AS event_type, j ->> '$.repo.name' AS repo_name
FROM raw_records
WHERE source = 'snapshot'
