-- uses: raw_records
SELECT source, j ->> '$.id' AS event_id, count(*) AS records,
       count(*) FILTER (json_exists(j, '$.org')) AS with_org_key
FROM raw_records
WHERE source <> 'snapshot' AND j IS NOT NULL
GROUP BY ALL
